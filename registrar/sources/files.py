"""Sinks: JSON exports and new table versions.

A changed table is always written to a new location (or appended to a database table),
never over the files the same plan reads: a Parquet folder cannot be overwritten while it
is being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_json(df: DataFrame, path: str) -> str:
    """Write one JSON object per row to the new folder ``path``, NULLs written as null.
    Fails if the folder exists."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    return path


def read_json_export(spark: SparkSession, path: str, like: DataFrame,
                     in_file_order: bool = False) -> DataFrame:
    """Read an export back with the schema of ``like``.

    With ``in_file_order`` the rows come back in the order they were written: by part
    file, then by position inside the file (files are read whole or in ordered splits).
    """
    df = spark.read.schema(like.schema).json(path)
    if not in_file_order:
        return df
    pos = (df.select("*", F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_pos")))
    return pos.orderBy("_file", "_block", "_pos").drop("_file", "_block", "_pos")


def _input_paths(df: DataFrame) -> list[str]:
    return [f.replace("file://", "").replace("file:", "") for f in df.inputFiles()]


def write_table(df: DataFrame, target: str, table: str | None = None, mode: str = "new",
                jdbc_properties: dict | None = None) -> str:
    """Persist a table version.

    ``target`` is a folder for a new Parquet version (``mode`` "new"), or a JDBC URL to
    write the rows to ``table``: a table that does not exist yet ("new"), or one that gains
    only these rows ("append"). A folder must not exist yet and must not hold files the plan
    reads.
    """
    if mode not in ("new", "append") or (mode == "append" and not target.startswith("jdbc:")):
        raise ValueError(f"unsupported write mode {mode!r} for {target}")
    if target.startswith("jdbc:"):
        if not table:
            raise ValueError("a database target needs a table name")
        df.write.jdbc(target, table, mode="append" if mode == "append" else "errorifexists",
                      properties=dict(jdbc_properties or {}))
        return f"{target}#{table}"
    norm = target.replace("file://", "").replace("file:", "").rstrip("/")
    for p in _input_paths(df):
        if p == norm or p.startswith(norm + "/"):
            raise ValueError(f"refusing to write {target}: the plan reads from it")
    df.write.mode("errorifexists").parquet(target)
    return target
