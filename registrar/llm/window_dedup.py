"""Removal of passages that documents repeat, found by hashes of every window of words.

A window is a fixed number of consecutive words. Its hash is a polynomial over the word hashes
(Rabin-Karp), taken for all windows of a block of texts from one running sum. Spark deals the hashes
by their leading bits and numbers the documents that hold each one: all but the smallest id repeat
it. Back at the texts, the repeated windows merge into the longest intervals of words to remove.

Within a block, only the smallest id of a hash asks who else has it; the others are known to repeat
it. So a passage that very many documents share reaches a task once for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.tokens import Words, blocks, find_words, mix, signed, span_hashes

WINDOW = 13
#: Text bytes whose hashes one task takes, and the parts that they come in.
TASK_BYTES = 32 << 20
PARTS = 8
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def window_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every window of ``n`` words that lies within one text."""
    hashes = span_hashes(words.data, words.starts, words.ends, exact=True)
    if hashes.size < n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.zeros(hashes.size + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, hashes.size), out=sums[1:])
    rolled = mix((sums[n:] - sums[:-n]) * _powers(_INVERSE, hashes.size - n + 1))
    text = np.repeat(np.arange(words.first.size - 1), np.diff(words.first))
    at = np.flatnonzero(text[:hashes.size - n + 1] == text[n - 1:])
    return at, rolled[at]


def _text_of(words: Words, at: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.first, at, side="right") - 1


def _ask(n: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (part, known, hashes, holders): the distinct windows of each document of a block, dealt
    into ``parts``. ``known`` ones are repeated, as the block has a smaller holder."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = find_words(block.column("text"))
            at, hashes = window_hashes(words, n)
            holders = block.column("id").to_numpy(zero_copy_only=False)[_text_of(words, at)]
            order = np.lexsort((holders, hashes))
            hashes, holders = hashes[order], holders[order]
            if not hashes.size:
                continue
            same = np.r_[False, hashes[1:] == hashes[:-1]]
            new = ~(same & np.r_[False, holders[1:] == holders[:-1]])
            hashes, holders = hashes[new], holders[new]
            known = np.r_[False, hashes[1:] == hashes[:-1]]
            key = (hashes % np.uint64(parts)).astype(np.int64) * 2 + known
            order = np.lexsort((holders, key))
            key = key[order]
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            ends = pa.array(np.r_[starts, key.size].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array((key[starts] // 2).astype(np.int32)), pa.array(key[starts] % 2 == 1),
                 pa.ListArray.from_arrays(ends, signed(hashes[order])),
                 pa.ListArray.from_arrays(ends, pa.array(holders[order]))],
                ["part", "known", "hashes", "holders"])
    return run


def repeated_windows(texts: DataFrame, n: int = WINDOW) -> DataFrame:
    """(id, hashes): the windows of each document that also start in one with a smaller id.
    ``texts`` has a long ``id`` and ``text``; rows of equal id are one document."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(size // TASK_BYTES, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    asked = texts.where("id IS NOT NULL").mapInArrow(
        _ask(n, tasks * PARTS), "part int, known boolean, hashes array<bigint>, holders array<bigint>")
    windows = (asked.repartition(tasks, "part")
               .select("part", "known", F.explode(F.arrays_zip("hashes", "holders")).alias("w"))
               .select("part", "known", F.col("w.hashes").alias("hash"), F.col("w.holders").alias("id")))
    holders = Window.partitionBy("part", "hash", F.when(F.col("known"), F.col("id"))).orderBy("id")
    return (windows.withColumn("place", F.rank().over(holders)).where("known OR place > 1")
            .groupBy("id").agg(F.collect_list("hash").alias("hashes")))


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    at = np.flatnonzero(kept)
    text = _text_of(words, at)
    follows = np.r_[False, text[1:] == text[:-1]] if at.size else np.zeros(0, bool)
    sizes = words.ends[at] - words.starts[at] + follows
    ends = np.cumsum(sizes)
    out = np.arange(ends[-1] if at.size else 0) + np.repeat(words.starts[at] - follows - (ends - sizes), sizes)
    made = words.data[out]
    made[(ends - sizes)[follows]] = 32
    offsets = np.r_[0, ends][np.searchsorted(text, np.arange(words.first.size))].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), words.first.size - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(made)]).cast(pa.string())


def _cut(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = find_words(block.column("text"))
            at, hashes = window_hashes(words, n)
            asked = block.column("hashes")
            owner = np.repeat(np.arange(len(asked), dtype=np.uint64),
                              np.asarray(asked.value_lengths().fill_null(0), np.int64))
            found = asked.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            hit = at[np.isin(hashes + mix(_text_of(words, at).astype(np.uint64)), found + mix(owner))]
            # windows over a word: one more from each start, one less n words later
            over = np.zeros(words.starts.size + 1, np.int64)
            np.add.at(over, hit, 1)
            np.add.at(over, hit + n, -1)
            gone = np.cumsum(over)[:-1] > 0
            text = _text_of(words, np.arange(gone.size))
            edge = np.r_[True, text[1:] != text[:-1]] if gone.size else gone
            starts = np.flatnonzero(gone & (edge | ~np.r_[False, gone[:-1]]))
            ends = np.flatnonzero(gone & (np.r_[edge[1:], True] | ~np.r_[gone[1:], False])) + 1
            owner = _text_of(words, starts)
            spans = pa.StructArray.from_arrays(
                [pa.array(starts - words.first[owner]), pa.array(ends - words.first[owner])], ["first", "end"])
            offsets = np.searchsorted(owner, np.arange(words.first.size)).astype(np.int32)
            removed = np.bincount(text[gone], minlength=words.first.size - 1)
            yield pa.RecordBatch.from_arrays(
                [block.column("row"), _joined(words, ~gone), pa.array(np.diff(words.first)),
                 pa.array(removed), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                ["row", "text", "n_words", "n_removed", "removed"])
    return run


def drop_repeated_windows(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          n: int = WINDOW) -> DataFrame:
    """``documents`` without the words of repeated windows, and with n_words, n_removed and removed
    added (columns of these names are replaced).

    Words are separated by space and tab to carriage return, and compared exactly. A word goes if it
    lies in a window of ``n`` words that also starts in a document with a smaller id, in the texts as
    given. The words that stay are joined by one space. ``removed`` lists the longest intervals of
    removed words: the number of the first one, from 0, and of the first one after them.

    Texts of fewer than ``n`` words lose nothing; null and empty ones come back empty. Rows that share
    an id are one document, so neither repeats the other. Rows without an id lose nothing and count
    for no other row. An empty table gives no rows.
    """
    others = [c for c in documents.columns if c != text_col]
    texts = documents.select(F.struct(*others).alias("row"), F.col(id_col).cast("long").alias("id"),
                             F.col(text_col).alias("text"))
    found = repeated_windows(texts.select("id", "text"), n).withColumnRenamed("id", "holder")
    rows = texts.join(found, F.col("id") == F.col("holder"), "left").select("row", "text", "hashes")
    made = "n_words long, n_removed long, removed array<struct<first:long,end:long>>"
    cut = rows.mapInArrow(_cut(n), f"row {texts.schema['row'].dataType.simpleString()}, text string, {made}")
    added = ["n_words", "n_removed", "removed"]
    return cut.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c)
                        for c in documents.columns if c not in added], *added)


def documents_without_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Word counts of each of ``documents`` and a digest of what stays of it."""
    cut = drop_repeated_windows(spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
