"""Removal of lines that many documents repeat, kept in one of them.

Each batch of documents becomes a sorted run of line keys (two 64-bit hashes) with the number of
documents and the document that keeps the line. Batches go from the largest ids to the smallest,
so the first batch that knows a key also knows its keeper. A new batch is merge-anti-joined with
the runs so far: unknown keys enter with their keeper, known ones only add to the count. When a
level holds ``FANOUT`` runs, they are merged into one run of the next level.

Only DataFrame functions are used, and only hashes and counts are compared between documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.storage import save

BLANKS = " \t\n\x0b\x0c\r"
BATCHES = 4
FANOUT = 2


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with ``A-Z`` in lower case. ``lower`` would also
    change other letters, so it only serves lines of single-byte characters."""
    bare = F.btrim(line, F.lit(BLANKS))
    return (F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)))


class LineRuns:
    """Levels of sorted runs (key1, key2, documents, keeper) in the shared work folder."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def all_keys(self) -> DataFrame | None:
        """Rows of all runs, or None if there are none yet."""
        found = None
        for run in (run for level in self.levels for run in level):
            found = run if found is None else found.union(run)
        return found

    def add(self, keys: DataFrame) -> None:
        """Add a batch (key1, key2, documents, keeper) as a run of the lowest level."""
        known = self.all_keys()
        if known is not None:
            fresh = (keys.join(known.select("key1", "key2").hint("merge"), ["key1", "key2"], "left_anti")
                     .select("key1", "key2", F.lit(0).cast("long").alias("documents"), "keeper"))
            keys = keys.withColumn("keeper", F.lit(None).cast("long")).union(fresh)
        self._put(0, keys)

    def _put(self, level: int, keys: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(save(merged(keys).sort("key1", "key2"), "line-run"))
        if len(self.levels[level]) >= FANOUT:
            full, self.levels[level] = self.levels[level], []
            union = full[0]
            for run in full[1:]:
                union = union.union(run)
            self._put(level + 1, union)


def merged(keys: DataFrame) -> DataFrame:
    """One row per key: documents added up, and the keeper that the first batch named."""
    return keys.groupBy("key1", "key2").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """``documents`` with repeated lines removed from the text, and n_lines and n_dropped added
    (columns of these names are replaced).

    Lines end at ``\\n``. Lines are equal if they have the same ``line_key``. A key of at least
    ``min_chars`` characters that at least ``min_documents`` documents hold stays only in the
    document of the largest id; there all its lines stay. Other lines are kept as they are.

    A null or empty text is one empty line and comes back empty. Rows that share an id are one
    document. Rows without an id keep all lines and count for no other row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("content"),
                              F.posexplode(F.split(text, "\n")).alias("place", "line"))
             .where("id IS NOT NULL").withColumn("line", line_key(F.col("line")))
             .where(F.char_length("line") >= min_chars)
             .select("id", "content", "place", F.xxhash64("line").alias("key1"),
                     F.xxhash64(F.lit(min_chars), "line").alias("key2")))
    lines = save(lines, "lines")

    runs = LineRuns()
    cuts = lines.approxQuantile("id", [i / BATCHES for i in range(1, BATCHES)], 0.01)
    bounds = [None, *sorted({int(c) for c in cuts}), None]
    for low, high in reversed(list(zip(bounds, bounds[1:]))):
        batch = lines
        if low is not None:
            batch = batch.where(F.col("id") > low)
        if high is not None:
            batch = batch.where(F.col("id") <= high)
        runs.add(batch.select("key1", "key2", "id").distinct().groupBy("key1", "key2")
                 .agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("keeper")))

    # Written first, so that the join below reads it as it is and can split a very common line.
    repeated = save(merged(runs.all_keys()).where(F.col("documents") >= min_documents), "repeated")
    gone = (lines.join(repeated, ["key1", "key2"]).where("id != keeper").groupBy("id", "content")
            .agg(F.collect_set("place").alias("gone")))
    # the whole row is one column, so that no column of the input can clash with those of the join
    row = F.col("row")
    text = F.coalesce(row[text_col], F.lit(""))
    kept = documents.select(F.struct("*").alias("row")).join(
        gone, (row[id_col].cast("long") == F.col("id")) & (F.xxhash64(text) == F.col("content")), "left")
    places = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), F.col("gone"))
    # the list of lines is bound to a name: written inside the inner function, it would be made for each line
    left = F.transform(F.array(F.split(text, "\n")), lambda all_lines: F.array_join(
        F.transform(places, lambda i: F.get(all_lines, i)), "\n"))[0]
    made = {text_col: F.when(F.col("gone").isNull(), text).otherwise(left),
            "n_lines": F.size(F.split(text, "\n")).cast("long"),
            "n_dropped": F.coalesce(F.size("gone"), F.lit(0)).cast("long")}
    return kept.select(*[made.get(c, row[c]).alias(c) for c in dict.fromkeys([*documents.columns, *made])])


def documents_without_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Line counts and a digest of what stays of each of ``documents``."""
    kept = drop_repeated_lines(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result for DuckDB, over a view named documents.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (keeper IS NOT NULL AND keeper != doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY doc_id
"""
