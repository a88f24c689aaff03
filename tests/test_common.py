"""The bounded ordered scans and the skew-safe lookup join."""

from __future__ import annotations

import random

from registrar.operators.common import broadcast_if_small, hot_keys, lookup_join, number_in_order, running_max_before


def test_number_in_order_across_several_bucket_levels(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(-500, 5000), 300)
    df = spark.createDataFrame([(k,) for k in keys], "seq bigint")
    got = {r.seq: r.new_id for r in number_in_order(df, "seq", 100, bucket_width=4).collect()}
    assert got == {k: 100 + i for i, k in enumerate(sorted(keys))}


def test_running_max_before_across_several_bucket_levels(spark):
    rnd = random.Random(5)
    keys = rnd.sample(range(0, 10_000), 400)
    vals = {k: rnd.randint(0, 1000) for k in keys}
    df = spark.createDataFrame([(k, v) for k, v in vals.items()], "k bigint, v bigint")
    got = {r.k: r.m for r in running_max_before(df, "k", "v", "m", bucket_width=3).collect()}
    best, want = None, {}
    for k in sorted(keys):
        want[k] = best
        best = vals[k] if best is None else max(best, vals[k])
    assert got == want


def test_lookup_join_with_a_hot_key_equals_plain_join(spark):
    # One key holds a third of the rows; NULL keys are kept by a left join.
    big = spark.createDataFrame([(i, 1 if i % 3 == 0 else (None if i % 7 == 0 else i % 50))
                                 for i in range(3000)], "rid bigint, k bigint")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(0, 40)], "sk bigint, v string")
    for how in ("left", "inner", "left_anti"):
        plain = big.join(small, big["k"] == small["sk"], how)
        split = lookup_join(big, small, "k", "sk", how, hot={1: 5, 2: 2})
        assert split.columns == plain.columns
        assert sorted(map(tuple, split.collect()), key=str) == sorted(
            map(tuple, plain.collect()), key=str)


def test_hot_keys_are_those_that_fill_more_than_a_partition(spark):
    even = spark.range(20_000).selectExpr("id % 1000 AS k")
    assert hot_keys(even, "k", fraction=0.5) == {}
    skewed = spark.range(20_000).selectExpr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id END AS k")
    assert hot_keys(skewed, "k", fraction=0.5).keys() == {7}
    assert hot_keys(skewed.where("false"), "k") == {}


def test_rows_without_a_key_are_dealt_over_all_partitions(spark):
    big = spark.range(8000).selectExpr("id", "CAST(NULL AS BIGINT) AS k")
    small = spark.range(10).selectExpr("id AS sk", "'x' AS v")
    joined = lookup_join(big, small.hint("merge"), "k", "sk")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = joined.selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in sizes) == 8000
    assert max(r["count"] for r in sizes) < 2000


def test_broadcast_is_bounded_in_rows_and_bytes(spark):
    def marked(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString()

    rows = spark.range(100).selectExpr("id", "repeat('x', 100) AS text", "map('a', text) AS fields")
    assert marked(broadcast_if_small(rows))
    assert not marked(broadcast_if_small(rows, max_rows=99))
    assert not marked(broadcast_if_small(rows, max_bytes=10_000))
    assert marked(broadcast_if_small(rows.where("false")))
