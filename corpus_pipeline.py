"""A training corpus from raw documents: good text, without repeats or benchmark passages, in pieces.

Each stage takes (spark, docs, source folder) and works on all rows that the stage before it kept.
``run`` writes each stage's result to the shared work folder before the next one reads it.

Null texts are handled as empty ones, which pass every stage but the first, where the model decides.
Of equal rows, the third stage keeps one. All stages but the last return the columns that they are
given, whatever else the table has, and an empty table comes back empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import decontamination, line_dedup, ngram_join, piece_sampling, quality
from registrar.llm.labelled import held_out
from registrar.llm.storage import save


def keep_good_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that the line model, trained on labelled documents of the input, rejects."""
    labels = spark.read.parquet(f"{source}/labels.parquet")
    model = quality.train_quality_model(docs, labels, held_out("doc_id", 3, 1))
    return quality.score_quality(docs, model).where("quality_score >= 0.5").drop("quality_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Cut lines that five or more documents share, but for one copy of each."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("row")))
    made = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return cut.select(*[made.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicate texts (five-word shingles, 0.8), and of
    rows that are equal in every column one. Rows without an id are in no group."""
    groups = ngram_join.near_duplicate_groups(docs)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    # only rows that share an id can be equal, so the others are not compared
    shared = save(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id")), "shared-ids")
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    return left.join(shared, same, "left_anti").union(left.join(shared, same, "left_semi").distinct())


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    # the whole row stands for the id, so each is judged by its own text, whatever ids repeat or are null
    found = decontamination.find_contamination(docs.select(F.struct("*").alias("row"), "text"),
                                               spark.read.parquet(f"{source}/benchmark.parquet"), id_col="row")
    return found.where(~decontamination.contaminated()).select("row.*")


def cut_into_pieces(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Add a sampled segmentation into vocabulary pieces, and whether it decodes to the same text."""
    vocabulary = piece_sampling.read_vocabulary(piece_sampling.default_model())
    decoded = piece_sampling.decode_pieces(piece_sampling.encode_pieces(docs, vocabulary), vocabulary)
    return decoded.withColumn("lossless", F.col("text").eqNullSafe(F.col("decoded"))).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over ``documents`` of the source folder."""
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, source), "stage")
    return docs
