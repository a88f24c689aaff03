"""Which ids earlier batches of a stream brought, kept as bitmaps: one bit for each id.

Each batch writes the bitmaps of its own ids, 32,768 consecutive ids in one, into parts by id. A later
batch only reads the parts that its ids fall into. The bitmaps become visible with the batch's commit
marker, like all its other outputs, so a batch that is run again sees what it saw the first time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.operators.common import materialize, once_per_key
from registrar.streaming.store import BatchStore

# PART_IDS consecutive ids share a part, so that ids that arrive together fall into few parts.
PART_IDS, PARTS = 1 << 16, 256
_BITS = "bucket bigint, bits binary"


def part_of(id_col: str) -> Column:
    """The part of an id, as column ``part``."""
    return F.pmod(F.expr(f"`{id_col}` div {PART_IDS}"), F.lit(PARTS)).cast("bigint").alias("part")


class SeenIds:
    """The ids named ``name`` in a stream's committed batches."""

    def __init__(self, store: BatchStore, name: str):
        self.store, self.name = store, name

    def add(self, ids: DataFrame, id_col: str, folder: str) -> list[int]:
        """Write the ids of a batch under its ``folder``; return their parts, for the commit marker."""
        bits = ids.groupBy(part_of(id_col), F.bitmap_bucket_number(id_col).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(id_col)).alias("bits"))
        return self.store.write_parts(bits, f"{folder}/{self.name}")

    def among(self, ids: DataFrame, id_col: str) -> DataFrame:
        """Those of the non-null ``ids`` that were seen, each once, as column ``seen_id``."""
        parts = [r[0] for r in ids.select(part_of(id_col)).distinct().collect()]
        bits = self.store.read_parts(self.name, _BITS, parts)
        at = ids.select(F.col(id_col).alias("seen_id"), F.bitmap_bucket_number(id_col).alias("id_bucket"),
                        F.bitmap_bit_position(id_col).cast("int").alias("at"))
        byte = F.conv(F.hex(F.expr("substring(bits, at div 8 + 1, 1)")), 16, 10).cast("int")
        return (at.join(bits, F.col("id_bucket") == F.col("bucket"))
                .where(F.getbit(byte, F.col("at") % 8) == 1).select("seen_id").distinct())

    def first_time(self, batch: DataFrame, id_col: str) -> DataFrame:
        """The rows of a batch that no committed batch had, each once. Written to the checkpoint folder."""
        return materialize(self.unseen(batch, id_col))

    def unseen(self, batch: DataFrame, id_col: str) -> DataFrame:
        """The same rows, not written yet, for a caller that stores what it makes of them.

        Only the ids are looked up, so that whole rows are compared with each other once, at the end."""
        seen = self.among(batch.select(id_col), id_col)
        new = batch.join(seen, F.col(id_col) == F.col("seen_id"), "left_anti")
        return once_per_key(new, id_col)
