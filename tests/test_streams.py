"""Streams equal their batch jobs, across a stop and a restart, with repeated deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from registrar.operators import access as A
from registrar.operators import changes as C
from registrar.operators import notify as N
from registrar.plans.change_log import apply_change_log
from registrar.session import work_folder
from registrar.sources import read_table, read_tables
from registrar.sources.tables import FEED_SCHEMAS, struct_of
from registrar.streaming import jobs as S
from registrar.streaming.store import BatchStore


def _chunks(df, key, n=3):
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    width = (hi - lo + 1) / n
    part = F.least(F.floor((F.col(key) - F.lit(lo)) / F.lit(width)), F.lit(n - 1))
    parts = [df.where(part == i) for i in range(n)]
    return parts + [parts[0]]          # the first chunk is delivered a second time


def _deliver(parts, folder, lo, hi):
    for i in range(lo, hi):
        parts[i].write.parquet(f"{folder}/chunk-{i:03d}")


def _finish(q):
    q.awaitTermination()
    q.stop()


def test_change_feed_dedup_and_notify_stream(spark, data_dir):
    src = f"{data_dir}/odd"
    base = work_folder(spark, "test-streams")
    changes = read_table(spark, src, "changes")
    users, students, scores = read_tables(spark, src, ("users", "students", "scores")).values()
    parts = _chunks(changes, "seq")
    for lo, hi in ((0, 2), (2, len(parts))):
        _deliver(parts, f"{base}/in", lo, hi)
        _finish(S.start_change_feed_dedup(spark, f"{base}/in", f"{base}/dedup"))
        _finish(S.start_notify_stream(spark, f"{base}/in", f"{base}/outbox",
                                      users, students, scores))
    dedup = S.read_changes(spark, f"{base}/dedup")
    assert dedup.count() == dedup.select("seq").distinct().count()
    assert dedup.count() == changes.select("seq").distinct().count()
    outbox = S.read_outbox(spark, f"{base}/outbox")
    batch = (N.notify_score_added(changes, users, students)
             .unionByName(N.notify_score_updated(changes, users, scores)))
    assert sorted(tuple(r) for r in outbox.collect()) == sorted(tuple(r) for r in batch.collect())


def test_access_log_stream_equals_batch(spark, data_dir):
    src = f"{data_dir}/odd"
    base = work_folder(spark, "test-access-stream")
    users = read_table(spark, src, "users")
    logins = _chunks(read_table(spark, src, "logins"), "attempt_id")
    requests = _chunks(read_table(spark, src, "requests"), "request_id")
    _deliver(requests, f"{base}/rq", 0, 2)      # requests before the logins they cite
    _deliver(logins, f"{base}/lg", 0, 1)
    _finish(S.start_access_log_stream(spark, f"{base}/lg", f"{base}/rq", users, f"{base}/st"))
    # Reading early gives the batch answer on what has arrived, and changes nothing later.
    early = S.read_access_decisions(spark, f"{base}/st")
    arrived = A.access_log_audit(requests[0].unionByName(requests[1]), logins[0], users)
    assert sorted(tuple(r) for r in early.collect()) == sorted(tuple(r) for r in arrived.collect())
    _deliver(logins, f"{base}/lg", 1, len(logins))
    _deliver(requests, f"{base}/rq", 2, len(requests))
    _finish(S.start_access_log_stream(spark, f"{base}/lg", f"{base}/rq", users, f"{base}/st"))
    got = S.read_access_decisions(spark, f"{base}/st")
    batch = A.access_log_audit(read_table(spark, src, "requests"),
                               read_table(spark, src, "logins"), users)
    assert got.count() == batch.count()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in batch.collect())


def test_change_log_stream_equals_batch(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    base = work_folder(spark, "test-change-log-stream")
    tables = read_tables(spark, src)
    changes = read_table(spark, src, "changes")
    parts = _chunks(changes, "seq")
    for lo, hi in ((0, 1), (1, len(parts))):
        _deliver(parts, f"{base}/in", lo, hi)
        _finish(S.start_change_log_stream(spark, f"{base}/in", tables, f"{base}/st",
                                          max_files_per_trigger=1))
    outcomes, final = S.read_change_log_state(spark, f"{base}/st", tables)
    batch = apply_change_log(tables["students"], tables["users"], tables["semesters"],
                             tables["courses"], tables["scores"], changes)
    assert sorted(tuple(r) for r in outcomes.collect()) == sorted(
        tuple(r) for r in batch.outcomes.collect())
    for name in tables:
        assert sorted(map(tuple, final[name].collect()), key=str) == sorted(
            map(tuple, batch.tables[name].collect()), key=str), name
    assert C.ingest_changes(changes).count() == outcomes.count()


def test_change_log_stream_batch_touching_one_table(spark, golden):
    from frames import make_changes
    base = work_folder(spark, "test-change-log-partial")
    first = make_changes(spark, [
        (1, "students", "insert", None, '{"student_code":"SV4"}'),
        (2, "scores", "update", 1, '{"score":9}'),
        (3, "students", "delete", 2, None)])
    second = make_changes(spark, [
        (4, "courses", "update", 1, '{"name":"Toán cao cấp"}'),
        (5, "courses", "delete", 4, None)])
    first.write.parquet(f"{base}/in/chunk-000")
    _finish(S.start_change_log_stream(spark, f"{base}/in", golden, f"{base}/st"))
    second.write.parquet(f"{base}/in/chunk-001")
    _finish(S.start_change_log_stream(spark, f"{base}/in", golden, f"{base}/st"))
    outcomes, final = S.read_change_log_state(spark, f"{base}/st", golden)
    batch = apply_change_log(golden["students"], golden["users"], golden["semesters"],
                             golden["courses"], golden["scores"], first.unionByName(second))
    assert sorted(map(tuple, outcomes.collect())) == sorted(map(tuple, batch.outcomes.collect()))
    for name in golden:
        assert sorted(map(tuple, final[name].collect()), key=str) == sorted(
            map(tuple, batch.tables[name].collect()), key=str), name


def test_requests_wait_only_for_logins_that_never_came(spark, golden):
    """Made-up logins and requests: an old session replayed months later, a login that comes late,
    and tokens that are nobody's."""
    base = work_folder(spark, "test-waiting")

    def day(days, hours=0):
        return dt.datetime(2025, 1, 1) + dt.timedelta(days=days, hours=hours)

    logins = [[(1, day(0), "admin", True), (2, day(0), "SV1", True)], [(70_000, day(90), "SV2", True)],
              [(3, day(91), "nobody", True)]]
    requests = [[(10, day(0, 1), "Bearer 1", "GET", "grades", None)],
                [(11, day(90), "Bearer 1", "GET", "grades", None), (12, day(91, 1), "Bearer 3", "GET", "courses", None),
                 (13, day(90, 1), "Bearer 70000", "GET", "grades", None), (14, day(90), "Bearer 999999999999", "GET", "grades", None),
                 (15, day(90), "Bearer 5", "GET", "grades", None), (16, day(90), None, "GET", "grades", None)],
                [(17, day(91, 2), "Bearer 2", "POST", "grades", None)]]
    schemas = {n: struct_of(FEED_SCHEMAS[n]) for n in ("logins", "requests")}
    for i in range(3):
        for name, rows in (("logins", logins[i]), ("requests", requests[i])):
            spark.createDataFrame(rows, schemas[name]).write.parquet(f"{base}/{name}/chunk-{i}")
        _finish(S.start_access_log_stream(spark, f"{base}/logins", f"{base}/requests", golden["users"], f"{base}/state"))
        seen = [spark.createDataFrame(sum(rows[:i + 1], []), schemas[n]) for n, rows in (("requests", requests), ("logins", logins))]
        got = S.read_access_decisions(spark, f"{base}/state")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(
            map(tuple, A.access_log_audit(*seen, golden["users"]).collect()), key=str)
    store = BatchStore(spark, f"{base}/state/batches")
    final = [{r.request_id for r in spark.read.parquet(f"{m['folder']}/decisions").collect()} for _, m in sorted(store.markers().items())]
    assert final == [{10}, {11, 13, 16}, {12, 17}]              # 14 and 15 still wait
    assert [m["parts"]["login_ids"] for _, m in sorted(store.markers().items())] == [[0], [1], [0]]
    assert {r.request_id for r in store.read_parts("held", S._HELD, [0]).collect()} == {12, 15}
