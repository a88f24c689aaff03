"""Toxic text by a small convolutional classifier, trained in numpy.

A word's vector is the sum of three rows of one table, chosen by two hashes of the word and one
of its first letters. One shared row therefore cannot make a word look like another, and related
word forms share a row. Filters over one, two and three words run over the whole text. The
largest answer of each filter (max pooling) feeds a logistic output.

A threshold is calibrated for each language, told by common words of the text itself. Scores are
shifted so that every language's threshold is 0.5.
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
TRAINING_DOCUMENTS = 2500
ROWS = 1 << 18
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
PREFIX_BYTES = 5

#: Frequent words by language, to tell which one a text is in.
COMMON_WORDS = {
    "en": "the of and to in that was is for with are this from have not",
    "de": "der die und das den von zu mit ist des nicht ein im auf für",
    "fr": "le les des est une du que dans qui pour pas sur avec au et",
    "es": "el los las del que una por con para es se no su al y",
}
LANGUAGES = len(COMMON_WORDS) + 1


def _common() -> tuple[np.ndarray, np.ndarray]:
    listed = [(w, k) for k, text in enumerate(COMMON_WORDS.values()) for w in text.split()]
    words = tokens.find_words(pa.array([w for w, _ in listed]), tokens.LETTERS)
    hashes = tokens.span_hashes(words.data, words.starts, words.ends)
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in listed])[order]


class Encoded(NamedTuple):
    """Table rows of each word (three per word), the first word of each text, its language."""

    rows: np.ndarray
    first: np.ndarray
    language: np.ndarray


def encode(column: pa.Array) -> Encoded:
    """Words are runs of ASCII letters, digits and characters beyond ASCII."""
    words = tokens.find_words(column, tokens.LETTERS)
    whole = tokens.span_hashes(words.data, words.starts, words.ends)
    start = tokens.span_hashes(words.data, words.starts, np.minimum(words.starts + PREFIX_BYTES, words.ends))
    rows = np.stack([whole % np.uint64(ROWS), (whole >> np.uint64(40)) % np.uint64(ROWS),
                     tokens.mix(start) % np.uint64(ROWS)], axis=1).astype(np.int32)
    known, language = _common()
    at = np.minimum(np.searchsorted(known, whole), known.size - 1)
    hit = np.flatnonzero(known[at] == whole)
    text = np.repeat(np.arange(len(column)), np.diff(words.first))[hit]
    counts = np.bincount(text * LANGUAGES + language[at[hit]], minlength=len(column) * LANGUAGES).reshape(-1, LANGUAGES)
    counts[:, -1] += counts.sum(axis=1) == 0
    return Encoded(rows, words.first, counts.argmax(axis=1))


def encode_all(column: pa.Array) -> Encoded:
    """``encode`` for a long column, block by block."""
    rows, first, language = zip(*(encode(block) for block in tokens.text_blocks(column)))
    return Encoded(np.concatenate(rows), tokens.joined_offsets(first), np.concatenate(language))


class ToxicityModel(NamedTuple):
    table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    thresholds: np.ndarray

    def pooled(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest answer of each filter in each text (0 at least), and the word where it begins
        (-1 if there is none)."""
        vectors = self.table[rows[:, 0]] + self.table[rows[:, 1]] + self.table[rows[:, 2]]
        count = np.diff(first)
        best = np.zeros((count.size, len(WIDTHS) * FILTERS), np.float32)
        place = np.full(best.shape, -1)
        for k, width in enumerate(WIDTHS):
            texts = np.flatnonzero(count >= width)
            if not texts.size:
                continue
            answer = np.zeros((len(vectors) - width + 1, FILTERS), np.float32)
            for j in range(width):
                answer += vectors[j:len(vectors) - width + 1 + j] @ self.filters[k][j]
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            for text in texts:
                own = answer[first[text]:first[text + 1] - width + 1]
                top = own.argmax(axis=0)
                value = own[top, np.arange(FILTERS)] + self.bias[part]
                best[text, part] = np.maximum(value, 0)
                place[text, part] = np.where(value > 0, first[text] + top, -1)
        return best, place

    def logits(self, encoded: Encoded) -> np.ndarray:
        return self.pooled(encoded.rows, encoded.first)[0] @ self.output[:-1] + self.output[-1]

    def scores(self, column: pa.Array) -> np.ndarray:
        encoded = encode(column)
        return 1 / (1 + np.exp(-np.clip(self.logits(encoded) - self.thresholds[encoded.language], -30, 30).astype(float)))


def _first_table(encoded: Encoded, labels: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Small random rows whose first number says how much oftener toxic texts use the row. Rows
    that no training text uses stay zero, so unknown words carry no weight."""
    owner = np.repeat(np.arange(labels.size), np.diff(encoded.first))
    seen = np.zeros((2, ROWS))
    for k in range(3):
        pairs = np.unique(owner.astype(np.int64) * ROWS + encoded.rows[:, k])
        for label in (0, 1):
            seen[label] += np.bincount(pairs[labels[pairs // ROWS] == label] % ROWS, minlength=ROWS)
    table = random.normal(0, 0.02, (ROWS, SIZE)).astype(np.float32)
    rate = (seen + 0.5) / (np.bincount(labels, minlength=2)[:, None] + 1)
    sure = seen.sum(axis=0) / (seen.sum(axis=0) + 5)
    table[:, 0] = np.clip(np.log(rate[1] / rate[0]) * sure, -1, 4) / 4
    table[seen.sum(axis=0) == 0] = 0
    return table


def _thresholds(logits: np.ndarray, language: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per language, the middle of the cut that tells most of the texts right. A language with few
    examples takes the cut of all texts."""

    def cut(values: np.ndarray, truth: np.ndarray) -> float:
        order = np.argsort(values)
        values, truth = values[order], truth[order]
        right = np.concatenate([[0], np.cumsum(truth == 0)]) + np.concatenate([np.cumsum(truth[::-1] == 1)[::-1], [0]])
        best = np.flatnonzero(right == right.max())
        edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
        return float((edges[best[0]] + edges[best[-1] + 1]) / 2)

    common = cut(logits, labels)
    return np.array([cut(logits[language == k], labels[language == k])
                     if min(np.bincount(labels[language == k], minlength=2)) >= 20 else common for k in range(LANGUAGES)])


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 6, batch: int = 64) -> ToxicityModel:
    """Fit the classifier on texts labelled 1 (toxic) or 0. A fifth of them is kept from the
    weights and calibrates the thresholds. Without texts of both labels, every score is 0.5."""
    random = np.random.default_rng(7)
    total = len(WIDTHS) * FILTERS
    filters = [random.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for k, width in enumerate(WIDTHS):
        filters[k][:, 0] += 1 / width
    output = np.concatenate([np.full(total, 0.3), [-1.0]]).astype(np.float32)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros((ROWS, SIZE), np.float32), filters, np.zeros(total, np.float32),
                             np.zeros(total + 1, np.float32), np.zeros(LANGUAGES))
    order = random.permutation(len(labels))
    kept, fitted = order[:len(order) // 5], order[len(order) // 5:]
    encoded = encode_all(texts.take(pa.array(fitted)))
    target = labels[fitted]
    model = ToxicityModel(_first_table(encoded, target, random), filters, np.zeros(total, np.float32), output,
                          np.zeros(LANGUAGES))
    table_rate = np.full(ROWS, 1e-2, np.float32)
    for epoch in range(epochs):
        rate = 0.1 / (1 + epoch)
        for part in np.array_split(random.permutation(target.size), max(1, target.size // batch)):
            at = np.concatenate([np.arange(encoded.first[i], encoded.first[i + 1]) for i in part])
            rows = encoded.rows[at]
            first = np.concatenate([[0], np.cumsum(np.diff(encoded.first)[part])])
            best, place = model.pooled(rows, first)
            error = (1 / (1 + np.exp(-(best @ output[:-1] + output[-1]))) - target[part]).astype(np.float32) / len(part)
            back = error[:, None] * output[:-1] * (place >= 0)
            output[:-1] -= rate * (best.T @ error)
            output[-1] -= rate * error.sum()
            model.bias[:] -= rate * back.sum(axis=0)
            for k, width in enumerate(WIDTHS):
                for f in range(FILTERS):
                    column = k * FILTERS + f
                    used = np.flatnonzero(place[:, column] >= 0)
                    for j in range(width):
                        own = rows[place[used, column] + j]
                        vectors = model.table[own].sum(axis=1)
                        pull = back[used, column]
                        change = pull[:, None] * filters[k][j][:, f]
                        filters[k][j][:, f] -= rate * (vectors.T @ pull)
                        for n in range(3):
                            step = np.sqrt(table_rate[own[:, n]])[:, None]
                            np.add.at(table_rate, own[:, n], (change ** 2).mean(axis=1))
                            np.add.at(model.table, own[:, n], -rate * change / step)
    judged = encode_all(texts.take(pa.array(kept)))
    return model._replace(thresholds=_thresholds(model.logits(judged), judged.language, labels[kept]))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, apart: Column,
                         per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that are not ``apart``."""
    sample = training_sample(documents, labels, "toxic", apart, per_class).toArrow()
    return train(sample.column("text").combine_chunks(), sample.column("label").to_numpy())


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "toxicity_score") -> DataFrame:
    """``documents`` with the probability that each text is toxic. Null and wordless texts are
    scored as a text without any word. A column of the name ``score_col`` is replaced."""
    kept = documents.drop(score_col)
    schema = kept.withColumn(score_col, F.lit(0.0)).schema
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tokens.blocks(batches, text_col):
            scores = shared.value.scores(block.column(text_col))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores)], [*block.schema.names, score_col])

    return kept.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Toxicity of each of ``documents``; a fifth of the labels is held out for testing."""
    documents = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    apart = held_out("doc_id", 5, 0)
    model = train_toxicity_model(documents, spark.read.parquet(f"{source}/labels.parquet"), apart)
    return (score_toxicity(documents, model, score_col="score")
            .select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
