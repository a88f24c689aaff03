"""Distributed building blocks used by several operators.

* ``once_per_key``: drop repeated deliveries of a feed row.
* ``broadcast_if_small``: broadcast a side only after a bounded check of its size.
* ``number_in_order`` and ``running_max_before``: order-dependent scans over a feed
  (consecutive ids, lateness) done without a global single-partition window. Rows are
  cut into buckets of ``bucket_width`` consecutive key values; each bucket is one window
  partition, and the per-bucket totals are scanned the same way one level up, so no
  task orders more than about 2 * ``bucket_width`` rows at any size.
* ``hot_keys`` and ``lookup_join``: joins that stay balanced when one key holds a large
  share of the rows.
* ``materialize`` and ``stored``: compute an input once that many branches reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key value of a feed whose rows sharing a key are whole copies of one
    delivery.

    On a table this is ``distinct()``: hash aggregation on the whole row with map-side
    combining, so repeated copies collapse before the shuffle (keeping strings through
    ``first()`` would force a sort-based aggregate). On a stream it is keyed
    deduplication with its state in the checkpoint.
    """
    if df.isStreaming:
        return df.dropDuplicates([key])
    return df.distinct()


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes.

    Both are summed within each partition first, so the check sends one row per partition. A
    larger side is left to a shuffled join (or to adaptive execution's own runtime size check).
    """
    size = F.lit(0).cast("bigint")
    for name, kind in df.dtypes:
        wide = kind in ("string", "binary") or "<" in kind
        size = size + (F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) if wide else F.lit(8))
    rows, total = df.agg(F.count(F.lit(1)), F.sum(size)).first()
    return F.broadcast(df) if rows <= max_rows and (total or 0) <= max_bytes else df


def _toward_zero(value: int, width: int) -> int:
    return -((-value) // width) if value < 0 else value // width


def scan_depth(df: DataFrame, key: str, width: int = DEFAULT_BUCKET_WIDTH) -> int:
    """Levels of bucketing needed so that no ordered scan sees more than ``width``
    consecutive key values (one small min/max aggregate)."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return 1
    depth = 1
    while hi - lo + 1 > width:
        lo, hi = _toward_zero(lo, width), _toward_zero(hi, width)
        depth += 1
    return depth


def _exclusive_prefix(df: DataFrame, key: str, value: str, how: str, width: int,
                      depth: int) -> DataFrame:
    """Add ``_prefix`` = sum or max of ``value`` over the rows with a smaller ``key``.

    Rows are cut into buckets of ``width`` consecutive keys (integral division, so exact
    for 64-bit keys; bucket 0 spans (-width, width)). Each bucket is one window partition,
    and the per-bucket totals are scanned the same way one level up, until a level spans
    at most ``width`` keys. No task ever orders more than 2 * width - 1 rows.
    """
    agg = F.sum if how == "sum" else F.max
    if depth <= 1:
        w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn("_prefix", agg(value).over(w))
    b, v = f"_b{depth}", f"_v{depth}"
    cut = df.withColumn(b, F.expr(f"`{key}` div {int(width)}"))
    totals = cut.groupBy(b).agg(agg(value).alias(v))
    carried = (_exclusive_prefix(totals, b, v, how, width, depth - 1)
               .select(b, F.col("_prefix").alias("_carry")))
    inner = (Window.partitionBy(b).orderBy(key)
             .rowsBetween(Window.unboundedPreceding, -1))
    local = agg(value).over(inner)
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(local, F.lit(0))
    else:
        combined = F.greatest(F.col("_carry"), local)
    return cut.join(carried, b).withColumn("_prefix", combined).drop(b, "_carry")


def number_in_order(df: DataFrame, order_col: str, start, out_col: str = "new_id",
                    bucket_width: int = DEFAULT_BUCKET_WIDTH,
                    depth: int | None = None) -> DataFrame:
    """Add ``out_col`` = start, start + 1, ... in ascending ``order_col`` (unique, non-NULL).

    ``start`` is an int or a Column; the number is ``start`` plus the count of rows
    before, from a bounded bucketed scan (``_exclusive_prefix``).
    """
    if depth is None:
        depth = scan_depth(df, order_col, bucket_width)
    start_col = start if not isinstance(start, int) else F.lit(start).cast("bigint")
    counted = _exclusive_prefix(df.withColumn("_one", F.lit(1).cast("bigint")), order_col,
                                "_one", "sum", bucket_width, depth)
    return (counted.withColumn(out_col, (start_col + F.coalesce(F.col("_prefix"), F.lit(0)))
                               .cast("bigint"))
            .drop("_one", "_prefix"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH,
                       depth: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``
    (NULL for the first row). ``order_col`` must be unique and non-NULL."""
    if depth is None:
        depth = scan_depth(df, order_col, bucket_width)
    return (_exclusive_prefix(df, order_col, value_col, "max", bucket_width, depth)
            .withColumnRenamed("_prefix", out_col))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder (``checkpoint()``, reliable, not
    executor-local) and continue from the written copy.

    Used where one derived input (such as the parsed feed) feeds many branches of a job:
    it is computed once, and a lost executor re-reads the copy instead of recomputing
    the whole lineage.
    """
    from registrar.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in a new folder, and read back from there.

    Unlike with ``materialize``, each use reads only the columns it needs, and the planner knows
    the size, so a small result is broadcast without a check.
    """
    from registrar.session import work_folder
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hot_keys(df: DataFrame, key, fraction: float = 0.01, seed: int = 17) -> dict:
    """Values of ``key`` (a name or Column) that hold more rows than an average shuffle
    partition, each with the number of partitions its rows would fill.

    Counted in a ``fraction`` sample of ``df``, drawn before the key is computed. Fewer keys
    than there are shuffle partitions can pass, so that bounds what reaches the Spark driver.
    Keys seen fewer than 10 times in the sample are too small to matter.
    """
    k = F.col(key) if isinstance(key, str) else key
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.sample(fraction=fraction, seed=seed).select(k.alias("_k")).rollup("_k")
              .agg(F.count(F.lit(1)).alias("_n"), F.grouping("_k").alias("_all")))
    rows = counts.where(F.col("_n") >= 10).orderBy(F.desc("_all"), F.desc("_n")).limit(partitions + 2).collect()
    total = rows[0]["_n"] if rows else 0
    return {r["_k"]: -(-r["_n"] * partitions // total) for r in rows
            if not r["_all"] and r["_k"] is not None and r["_n"] * partitions > total}


def part_of(key: str, row: Column, hot: dict) -> Column:
    """The part that a row with this key belongs to: 0, but for keys in ``hot`` (see ``hot_keys``), whose
    rows are dealt by the hash ``row``, and NULL keys, whose part is that hash."""
    part = F.when(F.col(key).isNull(), row)
    if hot:
        parts = F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])
        part = part.when(F.col(key).isin(list(hot)), F.pmod(row, F.try_element_at(parts, F.col(key))))
    return part.otherwise(F.lit(0))


def copies_per_part(key: str, hot: dict) -> Column:
    """All parts that rows with this key can belong to, as an array."""
    one = F.array(F.lit(0).cast("bigint"))
    if not hot:
        return one
    parts = F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])
    return F.when(F.col(key).isin(list(hot)), F.sequence(
        F.lit(0).cast("bigint"), F.try_element_at(parts, F.col(key)).cast("bigint") - 1)).otherwise(one)


def lookup_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                how: str = "left", hot: dict | None = None) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key``, safe for skewed and NULL keys.

    Rows of ``big`` whose key is in ``hot`` (see ``hot_keys``) are dealt over as many parts as
    the key fills partitions, and its rows of ``small`` are repeated once per part. Rows with
    a NULL key match nothing and are dealt over all partitions. Both sides are read once. On a
    stream it is the plain join.
    """
    if big.isStreaming:
        return big.join(small, big[big_key] == small[small_key], how)
    row = F.xxhash64(*[c for c, t in big.dtypes if "map<" not in t and t != "variant"])
    left = big.withColumn("_part", part_of(big_key, row, hot or {}))
    right = small.withColumn("_copy", F.explode(copies_per_part(small_key, hot or {})))
    return (left.join(right, (left[big_key] == right[small_key]) & (left["_part"] == right["_copy"]), how)
            .drop("_part", "_copy"))
