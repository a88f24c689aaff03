"""Intermediate tables written once to the shared work folder and read back.

A written table cuts lineage: a lost executor re-reads it instead of computing it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from registrar.session import work_folder


def save(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, to a new folder under the shared work
    folder; return the copy."""
    path = work_folder(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
