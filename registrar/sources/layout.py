"""Row order for tables that are read by filters on different columns.

Sorting by one column lets a reader skip data only for filters on that column. Here the columns
take turns: the order follows the interleaved bits of each column's position among its values, so
an equality filter on any of them meets few Parquet row groups and pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _position(value: Column, bounds: list) -> Column:
    """How many of ``bounds`` lie below the value; 0 for NULL."""
    below = F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < value) if bounds else F.array()
    return F.coalesce(F.size(below), F.lit(0)).cast("bigint")


def interleaved(positions: list[Column], bits: int) -> Column:
    """One number from the lowest ``bits`` bits of each position, taken in turn."""
    parts = [F.shiftleft(F.shiftright(p, bit).bitwiseAND(F.lit(1).cast("bigint")), bit * len(positions) + place)
             for bit in range(bits) for place, p in enumerate(positions)]
    return reduce(lambda a, b: a.bitwiseOR(b), parts)


def order_for_filters(df: DataFrame, columns: list[str], partitions: int | None = None,
                      bits: int = 6) -> DataFrame:
    """``df`` in an order in which a filter on any of ``columns`` skips most of the data.

    Each column is cut at 2**bits - 1 approximate quantiles, so frequent values do not fill the
    order; only these bounds reach the Spark driver. Within a cell, rows are sorted by the columns.
    Rows equal in all columns may go to several partitions, so one frequent value is not written
    by a single task. ``df`` is read three times: give it a stored table.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = df.agg(*[F.percentile_approx(c, shares).alias(c) for c in columns]).first()
    positions = [_position(F.col(c), sorted(set(found[c] or []))) for c in columns]
    cell = "_cell"
    while cell in df.columns:
        cell += "_"
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (df.withColumn(cell, interleaved(positions, bits))
            .repartitionByRange(partitions, cell, *columns, F.xxhash64(*df.columns))
            .sortWithinPartitions(cell, *columns).drop(cell))
