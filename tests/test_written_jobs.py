"""Write jobs leave their new tables and the status of each change in the work folder."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from registrar import __main__ as cli
from registrar.functions.columns import whole_number
from registrar.operators.changes import ingest_changes
from registrar.plans import jobs
from frames import make_changes, rows_of


def written(spark, label, name):
    root = spark.conf.get("spark.checkpoint.dir")
    found = glob.glob(f"{root.removeprefix('file:')}/{label}-*/{name}")
    return spark.read.parquet(max(found, key=os.path.getmtime))


@pytest.mark.parametrize("entity", ["courses", "semesters"])
def test_table_and_statuses_are_written(spark, data_dir, entity):
    source = f"{data_dir}/sf0.001"
    table = getattr(jobs, f"{entity}_update")(spark, source)
    assert rows_of(written(spark, f"{entity}_update", entity)) == rows_of(table)
    outcomes = written(spark, f"{entity}_update", "outcomes")
    updates = spark.read.parquet(f"{source}/changes.parquet").where(f"entity = '{entity}' AND op = 'update'")
    assert outcomes.count() == updates.select("seq").distinct().count()


def test_cascade_writes_what_is_left(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    remaining = jobs.students_delete_cascade(spark, source)
    for name in ("students", "users", "scores"):
        ids = remaining.where(F.col("table_name") == name).select("id")
        assert rows_of(written(spark, "students_delete_cascade", name).select("id")) == rows_of(ids)
    assert {r.status for r in written(spark, "students_delete_cascade", "outcomes").collect()} <= {200, 404}


def test_number_with_a_line_break_is_no_number(spark):
    frame = spark.createDataFrame([("7",), ("7\n",)], "t string")
    assert [r[0] for r in frame.select(whole_number("t")).collect()] == [7, None]


def test_every_delete_is_usable(spark):
    changes = make_changes(spark, [(1, "elsewhere", "delete", 1, None), (2, "elsewhere", "insert", None, "{}")])
    assert {r.seq: r.usable for r in ingest_changes(changes).collect()} == {1: True, 2: False}


def test_unusable_changes_are_written_apart(spark, data_dir):
    parsed = jobs.ingest_changes(spark, f"{data_dir}/odd")
    apart = written(spark, "quarantine", "changes")
    assert apart.where("error IS NULL").count() == 0
    assert 0 < apart.count() == parsed.where("NOT usable").count()


def test_audit_keeps_each_of_its_tables(spark, data_dir):
    source = f"{data_dir}/odd"
    assert rows_of(jobs.access_log_audit(spark, source)) == rows_of(jobs.request_authorization(spark, source))
    assert rows_of(written(spark, "access-audit", "outcomes")) == rows_of(jobs.login_outcomes(spark, source))
    assert rows_of(written(spark, "access-audit", "sessions")) == rows_of(jobs.session_claims(spark, source))


def test_job_parameters_from_the_shell(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *a, **k: spark)
    source = f"{data_dir}/sf0.001"
    student = spark.read.parquet(f"{source}/scores.parquet").where("student_id IS NOT NULL").first().student_id
    out = f"{tmp_path}/scores"
    cli.main(["scores_search", source, out, "--set", f"student_filter={student}", "--set", "semester_filter="])
    assert {r.student_id for r in spark.read.parquet(out).collect()} == {student}
    with pytest.raises(SystemExit):
        cli.main(["scores_search", source, f"{out}-2", "--set", "colour=red"])


def test_withdrawal_report_is_in_order(spark, data_dir):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        seqs = [r.seq for r in jobs.student_withdrawal(spark, f"{data_dir}/sf0.01").collect()]
    finally:
        spark.conf.unset(coalesce)
    assert len(seqs) > 50 and seqs == sorted(seqs)
