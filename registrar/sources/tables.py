"""Record tables and input feeds: their required schemas and how they are read.

A table may have more columns than the jobs name; those pass through every operator
unchanged. Reading checks that each required column is present and readable as its type,
and fails otherwise, so a job never runs on a table it would misread.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Required columns of the five record tables, as (name, type) in table order.
RECORD_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "students": [("id", T.LongType()), ("student_code", T.StringType()),
                 ("full_name", T.StringType())],
    "users": [("id", T.LongType()), ("username", T.StringType()), ("password", T.StringType()),
              ("role", T.StringType()), ("student_id", T.LongType()),
              ("fcm_token", T.StringType())],
    "semesters": [("id", T.LongType()), ("name", T.StringType()), ("start_date", T.DateType())],
    "courses": [("id", T.LongType()), ("semester_id", T.LongType()),
                ("teacher_id", T.LongType())],
    "scores": [("id", T.LongType()), ("student_id", T.LongType()),
               ("semester_id", T.LongType()), ("subject_name", T.StringType())],
}

# Columns of the three feeds that stand in for the service's traffic.
FEED_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "changes": [("seq", T.LongType()), ("ts", T.TimestampNTZType()), ("entity", T.StringType()),
                ("op", T.StringType()), ("target_id", T.LongType()), ("body", T.StringType())],
    "logins": [("attempt_id", T.LongType()), ("ts", T.TimestampNTZType()),
               ("username", T.StringType()), ("password_ok", T.BooleanType())],
    "requests": [("request_id", T.LongType()), ("ts", T.TimestampNTZType()),
                 ("auth_header", T.StringType()), ("method", T.StringType()),
                 ("resource", T.StringType()), ("query", T.StringType())],
}

RECORD_TABLES = ("students", "users", "semesters", "courses", "scores")


@dataclass(frozen=True)
class Database:
    """A database as the source of a job: its JDBC URL and the properties to connect with, such as
    ``user``, ``password`` and ``driver``. They are not part of its printed form."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)


class SchemaMismatch(ValueError):
    """A required column is missing or has a type it cannot be read as."""


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


def _readable_as(actual: T.DataType, wanted: T.DataType) -> bool:
    if actual == wanted:
        return True
    # Narrower integers widen to BIGINT without loss; timestamps stored without a zone
    # are the only timestamp kind the feeds use.
    if isinstance(wanted, T.LongType):
        return isinstance(actual, (T.IntegerType, T.ShortType, T.ByteType))
    return False


def check_schema(df: DataFrame, name: str,
                 required: list[tuple[str, T.DataType]]) -> DataFrame:
    """Cast required columns to their types (widening only); raise if one is unusable.

    Extra columns are kept, in their original position.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for col, wanted in required:
        if col not in fields:
            problems.append(f"{name}.{col} is missing")
        elif not _readable_as(fields[col], wanted):
            problems.append(f"{name}.{col} is {fields[col].simpleString()}, "
                            f"not {wanted.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    wanted_types = dict(required)
    return df.select([F.col(f).cast(wanted_types[f]).alias(f) if f in wanted_types
                      and fields[f] != wanted_types[f] else F.col(f) for f in df.columns])


def required_columns(name: str) -> list[tuple[str, T.DataType]]:
    if name in RECORD_SCHEMAS:
        return RECORD_SCHEMAS[name]
    if name in FEED_SCHEMAS:
        return FEED_SCHEMAS[name]
    raise KeyError(f"unknown table {name!r}")


def read_table(spark: SparkSession, source: str | Database, name: str, *,
               jdbc_properties: dict | None = None, num_partitions: int = 10) -> DataFrame:
    """Read one record table or feed and check its required columns.

    ``source`` is a folder holding ``<name>.parquet``, a ``Database`` or a JDBC URL. A database
    table is read in ``num_partitions`` parallel ranges of ``id`` (or of the feed's first
    column), which also caps the number of concurrent connections.
    """
    required = required_columns(name)
    if isinstance(source, Database):
        source, jdbc_properties = source.url, source.properties | (jdbc_properties or {})
    if source.startswith("jdbc:"):
        key = required[0][0]
        props = dict(jdbc_properties or {})
        whole = spark.read.jdbc(source, name, properties=props)
        actual = {c.lower(): c for c in whole.columns}
        # Bounds of the key, computed by the database (aggregate push-down).
        bounds = (spark.read.format("jdbc").options(url=source, dbtable=name,
                                                    pushDownAggregate="true", **props)
                  .load().agg(F.min(actual.get(key, key)), F.max(actual.get(key, key)))
                  .first())
        lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
        if lo is None:
            df = whole
        else:
            df = spark.read.jdbc(source, name, column=actual.get(key, key), lowerBound=int(lo),
                                 upperBound=int(hi) + 1, numPartitions=num_partitions,
                                 properties=props)
        # Database identifiers may come back upper-cased; map them onto the expected names.
        df = df.select([F.col(c).alias(c.lower()) for c in df.columns])
    else:
        df = spark.read.parquet(f"{source.rstrip('/')}/{name}.parquet")
    return check_schema(df, name, required)


def read_tables(spark: SparkSession, source: str, names=RECORD_TABLES, **kw) -> dict[str, DataFrame]:
    return {n: read_table(spark, source, n, **kw) for n in names}


def load_tables(spark: SparkSession, source: str, **kw) -> DataFrame:
    """Read the five record tables with their schemas: one row per table with its size.

    Raises ``SchemaMismatch`` (so nothing is returned) when a table cannot be read as
    required. Row counts are partial aggregates per table, unioned into five rows.
    """
    tables = read_tables(spark, source, RECORD_TABLES, **kw)
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"),
                       F.lit(len(df.columns)).cast("int").alias("columns"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Expected-result SQL (DuckDB): size of each record table, over views named after the tables.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns "
    f"WHERE table_name = '{t}') AS columns"
    for t in RECORD_TABLES)
