"""Stored tables that reports and filters read with little work."""

import uuid

import pytest
from pyspark.sql import functions as F

from frames import rows_of
from registrar.operators.reads import scores_search
from registrar.plans import jobs
from registrar.sources.layout import order_for_filters


def rows_read(df) -> int:
    """Rows that the scan of a plan without a shuffle gave to the filter."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().get("numOutputRows").get().value()


def test_either_filter_reads_a_small_part_of_the_scores(spark, tmp_path):
    # made-up scores; a third belongs to one semester
    scores = spark.range(400_000).select(
        "id", (F.xxhash64("id") % 5000 + 5000).alias("student_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(18)))
        .cast("bigint").alias("semester_id"))
    path = str(tmp_path / "scores")
    order_for_filters(scores, ["student_id", "semester_id"], partitions=16).write.option(
        "parquet.block.size", 64 << 10).option("parquet.page.row.count.limit", 1000).parquet(path)
    stored = spark.read.parquet(path)
    assert stored.exceptAll(scores).isEmpty() and stored.count() == 400_000
    one_student, one_semester = (scores_search(stored, "6000", None), scores_search(stored, None, "3"))
    assert rows_read(one_student) < 400_000 * 0.15
    assert rows_read(one_semester) < 400_000 * 0.25


def test_layout_keeps_nulls_repeats_and_empty_tables(spark):
    rows = [(None, 1, "a"), (5, None, "b"), (5, None, "b"), (None, None, None)]
    df = spark.createDataFrame(rows, "student_id bigint, semester_id bigint, _cell string")
    assert rows_of(order_for_filters(df, ["student_id", "semester_id"])) == rows_of(df)
    assert order_for_filters(df.limit(0), ["student_id", "semester_id"]).count() == 0


@pytest.fixture(scope="module")
def audit(spark, data_dir):
    name = f"access_{uuid.uuid4().hex[:8]}"
    jobs.access_tables(spark, f"{data_dir}/sf0.01", name)
    return name


@pytest.mark.parametrize("report", ["session_activity", "expired_credential_replays", "request_status_hourly",
                                    "fail_open_writes", "marks_exposure"])
def test_reports_from_stored_decisions_equal_those_from_the_feeds(spark, data_dir, audit, report):
    job, source = getattr(jobs, report), f"{data_dir}/sf0.01"
    assert rows_of(job(spark, source, audit=audit)) == rows_of(job(spark, source))


def test_stored_sessions_join_in_place(spark, data_dir, audit):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (jobs.session_activity, jobs.expired_credential_replays):
            df = report(spark, f"{data_dir}/sf0.01", audit=audit)
            plan = df._jdf.queryExecution().executedPlan().toString()
            below_join = plan[plan.index("SortMergeJoin"):]
            assert "Exchange" not in below_join
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
