"""Text quality from a linear-chain conditional random field over the lines of a document.

Each line is described by the make-up of its characters and words and by the same figures of
the lines before and after it. The field labels lines good or bad. Its forward-backward
marginals, weighted by line length, give the share of good text, which a logistic curve turns
into the score of the document.

Labels exist per document only. All lines of good documents count as good. Those of bad
documents start as bad, and are then labelled anew by the model in a few rounds, since a bad
document may hold good lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import tokens
from registrar.llm.labelled import held_out, training_sample

#: Most documents of each label that the model is trained on.
TRAINING_DOCUMENTS = 2000
ROUNDS = 3

_CLASSES = [b".,;:'\"-()?", b"|", b"!", b"#$%&*+/<=>@[]\\^_`{}~", b"0123456789", bytes(range(65, 91)),
            bytes(range(97, 123)) + bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(_CLASSES))
for _k, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _k


def line_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, the lines' lengths in bytes (at least 1), and the first line of
    each text. A null or empty text is one empty line."""
    data, offsets = tokens.text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    first = np.concatenate([[0], np.cumsum(1 + np.diff(np.searchsorted(breaks, offsets)))])
    line_end = np.append(line_start[1:], data.size)
    length = np.maximum(1, line_end - line_start)
    counts = []
    for k in range(len(_CLASSES)):
        total = np.concatenate([[0], np.cumsum(_CLASS_OF[data] == k)])
        counts.append((total[line_end] - total[line_start]) / length)
    words = tokens.find_words(column)
    hashes = tokens.span_hashes(words.data, words.starts, words.ends)
    again = np.zeros(hashes.size + 1)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1])
    begin, end = np.searchsorted(words.starts, line_start), np.searchsorted(words.starts, line_end)
    n_words = np.maximum(1, end - begin)
    repeated = np.maximum(0, again[end] - again[np.minimum(begin + 1, end)]) / n_words
    own = np.column_stack([*(np.sqrt(c) for c in counts), np.sqrt(repeated), np.log1p(length) / 8,
                           np.minimum(length / n_words, 40) / 40])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.column_stack([own, own ** 2, before, after, np.ones(len(own))]).astype(np.float32), length, first


class Marginals(NamedTuple):
    good: np.ndarray
    pairs: np.ndarray


def marginals(emission: np.ndarray, first: np.ndarray, moves: np.ndarray) -> Marginals:
    """Forward-backward over all texts at once: the probability that each line is good, and the
    expected number of moves from one label (bad, good) to the next."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    score = np.stack([np.exp(-np.logaddexp(0, emission)), np.exp(-np.logaddexp(0, -emission))], axis=1)
    move = np.exp(moves)
    ahead, back, scale = np.zeros_like(score), np.ones_like(score), np.ones(len(score))
    longest = int(size[0]) if size.size else 0
    active = np.searchsorted(-size, -np.arange(longest + 1), side="left")
    for t in range(longest):
        at = start[:active[t]] + t
        now = score[at] if t == 0 else (ahead[at - 1] @ move) * score[at]
        scale[at] = now.sum(axis=1)
        ahead[at] = now / scale[at][:, None]
    for t in range(longest - 2, -1, -1):
        at = start[:active[t + 1]] + t
        back[at] = (score[at + 1] * back[at + 1]) @ move.T / scale[at + 1][:, None]
    has_next = np.ones(len(score), bool)
    has_next[first[1:] - 1] = False
    at = np.flatnonzero(has_next)
    pairs = move * (ahead[at].T @ (score[at + 1] * back[at + 1] / scale[at + 1][:, None]))
    return Marginals(ahead[:, 1] * back[:, 1], pairs)


class QualityModel(NamedTuple):
    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float

    def good_lines(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability that each line is good, line lengths, and the first line of each text."""
        features, length, first = line_features(column)
        return marginals(features @ self.weights, first, self.moves).good, length, first

    def scores(self, column: pa.Array) -> np.ndarray:
        good, length, first = self.good_lines(column)
        return 1 / (1 + np.exp(-np.clip(self.slope * good_share(good, length, first) + self.offset, -30, 30)))


def good_share(good: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length-weighted mean of the line marginals of each text, as log-odds."""
    mean = np.add.reduceat(good * length, first[:-1]) / np.add.reduceat(length, first[:-1])
    mean = np.clip(mean, 1e-3, 1 - 1e-3)
    return np.log(mean / (1 - mean))


def _adam(gradient, values: np.ndarray, steps: int, rate: float) -> np.ndarray:
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, steps + 1):
        g = gradient(values)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        values = values - rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(spread / (1 - 0.99 ** t)) + 1e-8)
    return values


def train(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit the field and the curve on texts labelled 1 (good) or 0 (bad). Without texts of both
    labels, every score is 0.5."""
    if len(set(labels.tolist())) < 2:
        size = line_features(pa.array([""]))[0].shape[1]
        return QualityModel(np.zeros(size), np.zeros((2, 2)), 0.0, 0.0)
    features, length, first = zip(*(line_features(block) for block in tokens.text_blocks(texts)))
    features, length, first = np.concatenate(features, dtype=np.float64), np.concatenate(length), tokens.joined_offsets(first)
    owner = np.repeat(np.arange(len(labels)), np.diff(first))
    target = labels[owner].astype(float)
    has_next = owner[1:] == owner[:-1]
    weights = np.zeros(features.shape[1])
    value = _adam(lambda w: features.T @ (1 / (1 + np.exp(-features @ w)) - target) / len(target) + 1e-4 * w,
                  weights, 300, 0.1)
    value = np.concatenate([value, np.zeros(4)])
    for _ in range(ROUNDS):
        found = marginals(features @ value[:-4], first, value[-4:].reshape(2, 2)).good
        worst = np.minimum.reduceat(found, first[:-1])
        target = np.where((labels[owner] == 0) & ((found < 0.5) | (found == worst[owner])), 0.0, 1.0)
        label = target.astype(int)
        seen = np.bincount(2 * label[:-1][has_next] + label[1:][has_next], minlength=4)

        def gradient(v: np.ndarray) -> np.ndarray:
            now = marginals(features @ v[:-4], first, v[-4:].reshape(2, 2))
            return np.concatenate([features.T @ (now.good - target), now.pairs.ravel() - seen]) / len(target) + 1e-4 * v

        value = _adam(gradient, value, 100, 0.1)
    weights, moves = value[:-4], value[-4:].reshape(2, 2)
    share = good_share(marginals(features @ weights, first, moves).good, length, first)
    x = np.column_stack([share, np.ones(len(share))])
    slope, offset = _adam(lambda w: x.T @ (1 / (1 + np.exp(-x @ w)) - labels) / len(labels), np.array([1.0, 0.0]), 500, 0.1)
    return QualityModel(weights, moves, float(slope), float(offset))


def train_quality_model(documents: DataFrame, labels: DataFrame, apart: Column,
                        per_class: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on a bounded sample of the labelled documents that are not ``apart``."""
    sample = training_sample(documents, labels, "quality", apart, per_class).toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def score_quality(documents: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "quality_score") -> DataFrame:
    """``documents`` with the probability that each text is good. Null and empty texts are scored
    as one empty line. A column of the name ``score_col`` is replaced."""
    kept = documents.drop(score_col)
    schema = kept.withColumn(score_col, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tokens.blocks(batches, text_col):
            scores = model.scores(block.column(text_col))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores)], [*block.schema.names, score_col])

    return kept.mapInArrow(run, schema)


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality of each of ``documents``; a third of the labels is held out for testing."""
    documents = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    apart = held_out("doc_id", 3, 1)
    model = train_quality_model(documents, spark.read.parquet(f"{source}/labels.parquet"), apart)
    return (score_quality(documents, model, score_col="score")
            .select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
