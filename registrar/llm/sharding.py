"""Shards of bounded size by extendible hashing.

A row's place is the bits of its key's hash. The directory names shards by their leading bits:
all rows start in one bucket, and only a bucket over the byte limit is split on its next bit. Sizes
are summed for several depths at once, so each pass over the rows settles many levels. The whole
rows are then dealt out by shard, and each shard is written by one task into a folder of its own.

Only DataFrame functions are used, and the directory stays a table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.storage import save
from registrar.operators.common import broadcast_if_small
from registrar.session import work_folder

MAX_BYTES = 64 * 1024 * 1024
#: Depths settled by each pass beyond the one at which an even split would fit.
SPARE_BITS = 3


def _bits(value: Column) -> Column:
    return F.lpad(F.bin(value), 64, "0")


def shard_directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """(cell, shard, shard_bytes, shard_rows) for ``rows`` (path, size): ``path`` is a string of
    bits, ``cell`` its beginning, of a length that varies, and ``shard`` a beginning of the cell."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    low, high = 0, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS
    found, left = None, rows
    while True:
        cells = left.groupBy(F.substring("path", 1, high).alias("cell")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
        cells = save(cells, "cells")
        levels = cells.select("cell", "size", "rows", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
        levels = levels.withColumn("shard", F.expr("substring(cell, 1, depth)"))
        fits = (levels.groupBy("shard").agg(F.sum("size").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
                .where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1)))
        settled = (levels.join(fits, "shard").groupBy("cell")
                   .agg(F.min(F.struct("depth", "shard", "shard_bytes", "shard_rows")).alias("s"))
                   .select("cell", "s.shard", "s.shard_bytes", "s.shard_rows"))
        settled = save(settled, "directory")
        found = settled if found is None else found.union(settled)
        open_cells = cells.join(settled, "cell", "left_anti").select("cell")
        if high >= 128 or open_cells.isEmpty():
            return found
        left = left.join(open_cells, F.substring("path", 1, high) == F.col("cell"), "left_semi")
        low, high = high + 1, min(128, high + 1 + SPARE_BITS)


def _measures(id_col: str, text_col: str) -> list[Column]:
    return [F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(id_col).alias("key"), F.xxhash64(F.monotonically_increasing_id()).alias("spread")]


def _place(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Saved ``rows`` with the columns of ``_measures``, and the shard of each."""
    rows = rows.withColumn("path", F.concat(_bits(F.col("key")), _bits(F.col("spread"))))
    directory = save(shard_directory(rows.select("path", "size"), max_bytes), "directory")
    found = None
    for (length,) in sorted(directory.select(F.length("cell")).distinct().collect()):
        cells = broadcast_if_small(directory.where(F.length("cell") == length))
        part = rows.join(cells, F.substring("path", 1, length) == F.col("cell"))
        found = part if found is None else found.union(part)
    return rows.join(directory, F.col("path") == F.col("cell")) if found is None else found


def assign_shards(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_bytes: int = MAX_BYTES) -> DataFrame:
    """The id and n_bytes of each row with its shard: its name (leading hash bits, empty while one
    shard holds all), shard_bytes and shard_rows.

    Sizes are UTF-8 bytes of the text; a null text has none. No shard exceeds ``max_bytes``, but for
    one that holds a single longer text. Rows of equal id share their first 64 bits, null being an
    id like any other; only if they do not fit into one shard are they split further, in the order
    in which they were read. Other columns are ignored. An empty table gives no rows.
    """
    found = _place(save(documents.select(*_measures(id_col, text_col)), "sizes"), max_bytes)
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_bytes"), "shard", "shard_bytes", "shard_rows")


def write_shards(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 max_bytes: int = MAX_BYTES) -> DataFrame:
    """Write the rows, with all their columns, as one Parquet folder for each shard, under a new folder
    of the shared work folder. Returns what ``assign_shards`` does, and the shard's folder as ``shard_path``.
    """
    # the rows are saved first: read again from their source, they could come in another order
    rows = save(documents.select(F.struct("*").alias("row"), *_measures(id_col, text_col)), "rows", compression="zstd")
    found = _place(rows, max_bytes)
    folder, name = work_folder(documents.sparkSession, "shards"), "shard"
    while name in map(str.lower, documents.columns):
        name = f"_{name}"
    # a letter before the bits keeps them from being read as a number
    (found.select("row.*", F.concat(F.lit("b"), "shard").alias(name)).repartition(name)
     .write.partitionBy(name).option("compression", "zstd").parquet(folder))
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_bytes"), "shard", "shard_bytes", "shard_rows",
                        F.concat(F.lit(f"{folder}/{name}=b"), "shard").alias("shard_path"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """All ``documents`` written as shards of at most 64 MiB of text, and the shard of each."""
    return write_shards(spark.read.parquet(f"{source}/documents.parquet"))
