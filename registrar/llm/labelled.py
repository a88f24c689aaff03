"""Bounded, balanced samples of labelled documents to train small classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, modulus: int, remainder: int) -> Column:
    """True for ids kept apart for testing: those whose CRC-32, as text, leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % modulus == remainder, F.lit(False))


def training_sample(documents: DataFrame, labels: DataFrame, label: str, apart: Column,
                    per_class: int) -> DataFrame:
    """(text, label) of at most ``per_class`` documents for each of the labels 0 and 1, chosen by
    a hash of doc_id; documents ``apart`` are never taken. Only the bounded list of chosen ids is
    broadcast."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(~apart).distinct()
    ids = None
    for value in (0, 1):
        part = (known.where((F.col("label") == value) & F.col("doc_id").isNotNull())
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        ids = part if ids is None else ids.union(part)
    return documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")
