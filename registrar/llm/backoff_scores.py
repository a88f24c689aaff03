"""Stupid-backoff language-model scores of documents, with counts from the whole corpus.

The tables of n-gram counts are split by hash. Documents are dealt into blocks, and each block
sends its distinct n-grams, exploded by hash range, to the part of the table that holds them.
There they are counted over all blocks and joined back: every block learns how often the other
blocks hold its n-grams. The scores are then summed per document.

A frequent n-gram travels once per block, however often it occurs, so no part of the table holds
more than its share. A document is scored by the counts of all *other* documents: its own
n-grams would otherwise always be known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import tokens

#: Text in one block, and in the n-grams of one part of the count table.
BLOCK_TEXT_BYTES = 8_000_000
BACKOFF = 0.4
#: Bits of an n-gram's hash that are kept. Of 10^12 n-grams, one in 70,000 shares them with another.
HASH_BITS = 56


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and the place in them of each value (as ``np.unique``, in less memory)."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(values.size, bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(values.size, np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], place


def _grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Of a block of texts: its distinct n-grams of all orders, ascending, with their counts; and
    for each order the place in them of the n-gram that ends at each word (-1 if none does)."""
    hashes, firsts = [np.zeros(0, np.uint64)], []
    for part in tokens.text_blocks(texts.combine_chunks()):
        words = tokens.find_words(part, tokens.LETTERS)
        hashes.append(tokens.span_hashes(words.data, words.starts, words.ends))
        firsts.append(words.first)
    hashes, first = np.concatenate(hashes), tokens.joined_offsets(firsts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = np.arange(owner.size) - first[owner]
    found, ends = [], []
    for n in range(1, order + 1):
        found.append(tokens.ngrams(hashes, first, n)[1])
        ends.append(np.flatnonzero(inside >= n - 1))
    found = np.concatenate(found) >> np.uint64(64 - HASH_BITS)
    distinct, place = _distinct(found)
    places, at = [], 0
    for end in ends:
        full = np.full(owner.size, -1, np.int32)
        full[end] = place[at:at + end.size]
        places.append(full)
        at += end.size
    return distinct, places, np.bincount(place, minlength=distinct.size), first


def _pack(rows: list[np.ndarray]) -> pa.Array:
    """The values of each row as one binary: first their lowest bytes, then the next ones, so that
    the high bytes, nearly all equal, compress to almost nothing on their way between tasks."""
    return pa.array([x.view(np.uint8).reshape(x.size, x.itemsize).T.tobytes() for x in rows], pa.binary())


def _unpack(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The values that ``_pack`` made each row of."""
    size = np.dtype(kind).itemsize
    return [np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for x in column]


def _elsewhere(place: np.ndarray, owner: np.ndarray, total: np.ndarray) -> np.ndarray:
    """For each word, how often the n-gram ending there occurs in other documents."""
    has = np.flatnonzero(place >= 0)
    key = owner[has].astype(np.int64) * total.size + place[has]
    _, back = _distinct(key)
    counts = np.zeros(place.size)
    counts[has] = total[place[has]] - np.bincount(back)[back]
    return counts


def score_by_backoff(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     order: int = 3) -> DataFrame:
    """Score each text by the n-grams, up to ``order`` words long, of all other rows.

    A word scores the count of the longest n-gram ending there that is known, divided by the
    count of that n-gram without the word, times 0.4 for each order skipped. A word that no other
    row holds counts as half an occurrence.

    Returns per row: the id, n_words, log_score (sum of natural logarithms) and mean_log_score.
    Texts that are null or have no words get n_words 0 and null scores. Repeated rows are separate
    documents and know each other's n-grams; ids may repeat or be null. Other columns are ignored.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, count = 0, 0
        for block in tokens.blocks(batches, "text"):
            words = tokens.find_words(block.column("text"), tokens.LETTERS)
            size, count = size + words.data.size, count + words.starts.size
        yield pa.RecordBatch.from_arrays([pa.array([size]), pa.array([count])], ["size", "words"])

    size, words = docs.select("text").mapInArrow(measure, "size long, words long").agg(
        F.sum("size"), F.sum("words")).first()
    parts = max(1, -(-(size or 0) // BLOCK_TEXT_BYTES))
    all_words = words or 0
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(parts)).cast("int"))
    edges = np.array([(k << HASH_BITS) // parts for k in range(1, parts)], np.uint64)

    def explode(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, _, counts, _ = _grams(pa.Table.from_batches(batches).column("text"), order)
        at = np.searchsorted(grams, edges)
        # ascending hashes travel as the steps between them, which are smaller numbers
        steps = [np.diff(x, prepend=np.uint64(0)) for x in np.split(grams, at)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(parts, dtype=np.int32)), pa.array(np.full(parts, key[0].as_py(), np.int32)),
             _pack(steps), _pack(np.split(counts.astype(np.int32), at))],
            ["part", "block", "grams", "counts"])

    def count(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        grams = [np.cumsum(x, dtype=np.uint64) for x in _unpack(table.column("grams"), np.uint64)]
        own = np.concatenate(_unpack(table.column("counts"), np.int32)).astype(np.int64)
        _, place = _distinct(np.concatenate(grams))
        others = np.bincount(place, own).astype(np.int64)[place] - own if own.size else own
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(grams), key[0].as_py(), np.int32)), table.column("block").combine_chunks(),
             _pack(np.split(others, np.cumsum([x.size for x in grams])[:-1]))], ["part", "block", "others"])

    def score(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        _, places, counts, first = _grams(texts.column("text"), order)
        answers = answers.sort_by("part").column("others")
        total = counts + np.concatenate([np.zeros(0, np.int64), *_unpack(answers, np.int64)])
        length = np.diff(first)
        owner = np.repeat(np.arange(length.size), length)
        known = [_elsewhere(place, owner, total) for place in places]
        rest = np.maximum(1, all_words - length)[owner]
        value = np.maximum(known[0], 0.5) / rest
        for n in range(1, order):
            before = np.concatenate([[0], known[n - 1][:-1]])
            value = np.where(known[n] > 0, known[n] / np.maximum(1, np.maximum(before, known[n])), BACKOFF * value)
        sums = np.concatenate([[0], np.cumsum(np.log(value))])
        log_score = sums[first[1:]] - sums[first[:-1]]
        none = length == 0
        return pa.table({"id": texts.column("id"), "n_words": pa.array(length.astype(np.int64)),
                         "log_score": pa.array(log_score, mask=none),
                         "mean_log_score": pa.array(log_score / np.maximum(1, length), mask=none)})

    answers = (docs.groupBy("block").applyInArrow(explode, "part int, block int, grams binary, counts binary")
               .groupBy("part").applyInArrow(count, "part int, block int, others binary"))
    return (docs.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(score, f"id {kind}, n_words long, log_score double, mean_log_score double")
            .withColumnRenamed("id", id_col))


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """Language-model scores of each of ``documents``."""
    return score_by_backoff(spark.read.parquet(f"{source}/documents.parquet"))
