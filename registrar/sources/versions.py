"""Table versions kept in ranges of ids: a new version writes only the ranges that changed.

Every range of ``2 ** bits`` consecutive ids has a folder of its own. A version is the table as it was
first given, and the folder of each range that was written since. Both a range nobody touched and the
first table keep their files. Up to ``2 ** SPLIT_BITS`` tasks write one range, each a file of consecutive ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: About four million ids a range: some 100 MB of marks.
RANGE_BITS = 22
SPLIT_BITS = 3


class RangedTable:
    """A version of a table with a never-null ``id``. ``paths`` maps the ranges that were written since
    ``first`` to their folder, or to None where no row is left."""

    def __init__(self, first: DataFrame, paths: dict[int, str | None] | None = None, bits: int = RANGE_BITS):
        self.first, self.bits = first, bits
        self.paths = {int(r): path for r, path in (paths or {}).items()}

    def _within(self, ranges) -> Column:
        """Whether an id lies in one of the ranges, as bounds on ``id`` that the Parquet scan can use to
        skip files and row groups."""
        found, runs = F.lit(False), []
        for r in sorted(ranges):
            if runs and runs[-1][1] == r:
                runs[-1][1] = r + 1
            else:
                runs.append([r, r + 1])
        for low, high in runs:
            found = found | ((F.col("id") >= low << self.bits) & (F.col("id") < high << self.bits))
        return found

    def read(self) -> DataFrame:
        """All rows of this version."""
        kept = self.first.where(~self._within(self.paths)) if self.paths else self.first
        written = [path for _, path in sorted(self.paths.items()) if path]
        if not written:
            return kept
        return kept.unionByName(self.first.sparkSession.read.schema(self.first.schema).parquet(*written))

    def replace(self, new: DataFrame, changed_ids: DataFrame, folder: str) -> RangedTable:
        """The version that holds ``new``. Only ranges with one of ``changed_ids`` (``id``) are computed
        and written, under the new ``folder``."""
        of_id = F.shiftright("id", self.bits)
        ranges = [r[0] for r in changed_ids.select(of_id).distinct().collect()]
        if not ranges:
            return self
        name = "id_range"
        while name in map(str.lower, new.columns):
            name = f"_{name}"
        split = F.shiftright("id", max(self.bits - SPLIT_BITS, 0))
        (new.where(self._within(ranges)).withColumn(name, of_id).repartition(name, split)
         .write.partitionBy(name).parquet(folder))
        files = self.first.sparkSession.read.schema(self.first.schema).parquet(folder).inputFiles()
        filled = {int(file.split("/")[-2].partition("=")[2]) for file in files}
        paths = {r: f"{folder}/{name}={r}" if r in filled else None for r in ranges}
        return RangedTable(self.first, self.paths | paths, self.bits)
