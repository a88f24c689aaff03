"""Tables kept in ranges of ids: only ranges that change are written, and the rows stay right."""

from __future__ import annotations

import json

from frames import make_changes, rows_of

from registrar import __main__ as cli
from registrar.plans import jobs
from registrar.plans.change_log import apply_change_log
from registrar.session import work_folder
from registrar.sources import Database, read_table
from registrar.sources.versions import RangedTable
from registrar.streaming import jobs as S
from registrar.streaming.store import BatchStore

ROWS = "id bigint, id_range string"


def test_only_changed_ranges_are_written(spark):
    base = work_folder(spark, "test-ranges")
    spark.createDataFrame([(i, "old") for i in range(-20, 60)], ROWS).write.parquet(f"{base}/first")
    first = RangedTable(spark.read.parquet(f"{base}/first"), bits=4)
    new = first.read().selectExpr("id", "if(id = 5, 'new', id_range) AS id_range").where("id < 16 OR id >= 32")
    ids = spark.createDataFrame([(5,), *[(i,) for i in range(16, 32)]], "id bigint")
    second = first.replace(new, ids, f"{base}/second")
    assert {r: bool(path) for r, path in second.paths.items()} == {0: True, 1: False}
    assert rows_of(second.read()) == rows_of(new)
    again = RangedTable(first.first, json.loads(json.dumps(second.paths)), bits=4)     # as a commit marker keeps it
    third = again.replace(new.where("id != -1"), spark.createDataFrame([(-1,)], "id bigint"), f"{base}/third")
    assert third.paths == second.paths | {-1: f"{base}/third/_id_range=-1"}
    assert rows_of(third.read()) == rows_of(new.where("id != -1"))
    assert third.replace(new, ids.limit(0), f"{base}/fourth") is third


def test_untouched_ranges_are_not_scanned(spark):
    base = work_folder(spark, "test-ranges")
    spark.range(64).write.parquet(f"{base}/first")
    table = RangedTable(spark.read.parquet(f"{base}/first"), {1: None}, bits=4)
    assert "LessThan(id,16)" in table.read()._jdf.queryExecution().toString()


def _apply(spark, base, tables, batches, **kw):
    for i, batch in enumerate(batches):
        batch.write.parquet(f"{base}/in/chunk-{i:03d}")
        query = S.start_change_log_stream(spark, f"{base}/in", tables, f"{base}/state", **kw)
        query.awaitTermination()
        query.stop()
    return S.read_change_log_state(spark, f"{base}/state", tables)


def test_stream_keeps_the_files_of_untouched_ranges(spark, golden):
    base = work_folder(spark, "test-ranges")
    batches = [make_changes(spark, rows) for rows in (
        [(1, "scores", "update", 1, '{"score":9}'), (2, "scores", "update", 3, '{"score":4}'),
         (3, "students", "insert", None, '{"student_code":"SV4"}')],
        [(4, "scores", "update", 4, '{"score":1}'), (5, "scores", "update", 99, '{"score":1}')],
        [(6, "students", "update", 2, '{"student_code":"SV2b"}'), (7, "students", "delete", 9, None)])]
    outcomes, tables = _apply(spark, base, golden, batches, range_bits=1)
    whole = apply_change_log(*[golden[n] for n in ("students", "users", "semesters", "courses", "scores")],
                             batches[0].union(batches[1]).union(batches[2]))
    assert rows_of(outcomes) == rows_of(whole.outcomes)
    for name, table in tables.items():
        assert rows_of(table) == rows_of(whole.tables[name]), name
    written = [m["paths"] for _, m in sorted(BatchStore(spark, f"{base}/state/batches").markers().items())]
    assert [set(m["scores"]) for m in written] == [{"0", "1"}, {"0", "1", "2"}, {"0", "1", "2"}]
    assert written[1]["scores"]["0"] == written[0]["scores"]["0"] == written[2]["scores"]["0"]
    assert written[2]["scores"]["2"] is None                    # its last row went with its student
    assert set(written[0]["users"]) == {"4"} and set(written[2]["users"]) == {"2", "3", "4"}
    assert not any(m["courses"] or m["semesters"] for m in written)


def test_jobs_go_on_from_the_last_version(spark, data_dir):
    source, versions = f"{data_dir}/odd", work_folder(spark, "test-versions")
    jobs.scores_update(spark, source, versions=versions)
    last = jobs.scores_delete(spark, source, versions=versions)
    updated, deleted = jobs.scores_update(spark, source), jobs.scores_delete(spark, source)
    assert rows_of(last) == rows_of(updated.join(deleted, "id", "left_semi"))


def test_first_new_id_is_a_parameter(spark, data_dir):
    source = f"{data_dir}/odd"
    old, new = read_table(spark, source, "courses"), jobs.courses_insert(spark, source, next_id=10**12)
    added = sorted(r.id for r in new.join(old, "id", "left_anti").collect())
    assert added == list(range(10**12, 10**12 + len(added))) and added


class _Reader:
    """Stands in for a database connection and notes how it was opened."""

    def __init__(self, table):
        self.table, self.opened = table, []

    read = property(lambda self: self)

    def jdbc(self, url, name, properties, **bounds):
        self.opened.append((url, properties))
        return self.table

    def format(self, name):
        return self

    def options(self, url, dbtable, pushDownAggregate, **properties):
        self.opened.append((url, properties))
        return self

    def load(self):
        return self.table


def test_jobs_connect_with_user_and_password(golden):
    given = {"user": "made-up", "password": "not-a-real-one"}
    source, reader = Database("jdbc:nowhere", given), _Reader(golden["scores"])
    assert rows_of(jobs.scores_search(reader, source, semester_filter="")) == rows_of(golden["scores"])
    assert reader.opened == [("jdbc:nowhere", given)] * 3
    assert "not-a-real-one" not in repr(source)


def test_connection_file_of_the_command_line(spark, monkeypatch, tmp_path):
    seen = []
    monkeypatch.setattr(cli, "build_session", lambda *a, **k: spark)
    monkeypatch.setattr(jobs, "role_census", _census(seen))
    (tmp_path / "connect.json").write_text('{"user": "made-up"}')
    cli.main(["role_census", "jdbc:nowhere", f"{tmp_path}/out", "--connect", f"{tmp_path}/connect.json"])
    assert seen == [Database("jdbc:nowhere", {"user": "made-up"})]


def _census(seen):
    def role_census(spark, source):
        seen.append(source)
        return spark.range(1)
    role_census.__module__ = jobs.__name__
    return role_census


def test_several_tasks_write_a_range(spark):
    base = work_folder(spark, "test-ranges")
    table = spark.range(256).toDF("id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")     # it joins partitions this small
    try:
        written = RangedTable(table, bits=7).replace(table, table, f"{base}/new")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert all(len(spark.read.parquet(path).inputFiles()) > 1 for path in written.paths.values())
    assert rows_of(written.read()) == rows_of(table)
