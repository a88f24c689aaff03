"""Reports on what the write feed did: rejected changes, the net effect on each table, and the
history of every score. All of them use the result of ``apply_change_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.columns import read_as
from registrar.operators.changes import BROADCAST_ROWS, ENTITY_COLUMNS, field, names
from registrar.operators.common import (DEFAULT_BUCKET_WIDTH, broadcast_if_small, materialize,
                                        once_per_key)
from registrar.plans.change_log import ChangeLogResult


def rejected_changes(changes: DataFrame, result: ChangeLogResult) -> DataFrame:
    """Every change that was not applied, as delivered, with its status and the kind of error."""
    error = F.col("error")
    reason = (F.when(F.col("status") == 404, F.lit("no_target"))
               .when(error == "body is not a JSON object", F.lit("no_object"))
               .when(error == "body is empty", F.lit("empty"))
               .when((error == "id cannot be set") | error.startswith("unknown column"), F.lit("unknown_column"))
               .when(error == "student_code is required", F.lit("no_student_code"))
               .when(error.startswith("unknown"), F.lit("unknown_target"))
               .otherwise(F.lit("bad_value")))
    failed = result.outcomes.where(F.col("status") != 200).select("seq", "status")
    return (once_per_key(changes, "seq").join(failed, "seq")
            .join(result.rejected.select("seq", "error"), "seq", "left")
            .select("seq", "ts", "entity", "op", "target_id", "body", "status", reason.alias("reason")))


def table_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that differ between two versions of a table, by id: ``action`` (insert, update or
    delete), ``changed_columns`` of an update, and the new row (NULLs for a delete)."""
    values = [c for c in new.columns if c != "id"]
    before = old.select(F.col("id").alias("_old_id"), *[F.col(c).alias(f"_old_{c}") for c in values])
    changed = F.array_sort(F.array_compact(F.array(
        *[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in values])))
    action = (F.when(F.col("_old_id").isNull(), F.lit("insert"))
               .when(F.col("id").isNull(), F.lit("delete"))
               .when(F.size(changed) > 0, F.lit("update")))
    return (before.join(new, F.col("_old_id") == F.col("id"), "full_outer")
            .withColumn("action", action).where(F.col("action").isNotNull())
            .select(F.coalesce("id", "_old_id").alias("id"), "action",
                    F.when(F.col("action") == "update", changed).alias("changed_columns"), *values))


def score_history(scores: DataFrame, result: ChangeLogResult,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every version of every score, the changes that started and ended it, and what ended it.

    Only scores that were updated need ordering; all others have one version. The versions of a
    score are ordered within buckets of ``bucket_width`` consecutive seqs, and only one row per
    bucket is carried over to the next, so a score updated very often is not ordered in one task.
    """
    columns = ENTITY_COLUMNS["scores"]
    fields, starts = F.col("fields"), F.lit(None).cast("bigint").alias("from_seq")
    # Values are wrapped, so that a value set to NULL differs from one that was not set.
    given = {c: F.struct(read_as(field(fields, c), t).alias("v")) for c, t in columns}
    started = (scores.select("id", starts, *[F.struct(F.col(c).alias("v")).alias(c) for c, _ in columns])
               .unionByName(result.scores.inserted.select(
                   F.col("new_id").alias("id"), F.col("seq").alias("from_seq"), *[v.alias(c) for c, v in given.items()])))
    updates = materialize(result.scores.applied_updates.select(
        F.col("target_id").alias("id"), F.col("seq").alias("from_seq"),
        *[F.when(names(fields, c), v).alias(c) for c, v in given.items()]))
    updated = broadcast_if_small(updates.select("id").distinct(), BROADCAST_ROWS)
    single = (started.join(updated, "id", "left_anti")
              .select("id", F.lit(1).cast("bigint").alias("version"), "from_seq",
                      F.lit(None).cast("bigint").alias("to_seq"), *[F.col(c)["v"].alias(c) for c, _ in columns]))

    first_rows = F.col("from_seq").asc_nulls_first()
    in_bucket = Window.partitionBy("id", "_bucket").orderBy(first_rows)
    so_far = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = materialize(
        started.join(updated, "id", "left_semi").unionByName(updates)
        .withColumn("_bucket", F.expr(f"from_seq div {int(bucket_width)}"))
        .select("id", "_bucket", "from_seq", F.count(F.lit(1)).over(so_far).alias("version"),
                F.lead("from_seq").over(in_bucket).alias("to_seq"),
                *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c, _ in columns]))
    buckets = Window.partitionBy("id").orderBy(F.col("_bucket").asc_nulls_first())
    before = buckets.rowsBetween(Window.unboundedPreceding, -1)
    carried = (local.groupBy("id", "_bucket")
               .agg(F.max("version").alias("_n"), F.min("from_seq").alias("_first"),
                    *[F.max_by(c, "version").alias(c) for c, _ in columns])
               .select(F.col("id").alias("_id"), F.col("_bucket").alias("_of"), F.sum("_n").over(before).alias("_before"),
                       F.lead("_first").over(buckets).alias("_next"),
                       *[F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c, _ in columns]))
    several = (local.join(carried, (F.col("id") == F.col("_id")) & F.col("_bucket").eqNullSafe(F.col("_of")))
               .select("id", (F.col("version") + F.coalesce("_before", F.lit(0))).alias("version"), "from_seq",
                       F.coalesce("to_seq", "_next").alias("to_seq"),
                       *[F.coalesce(c, f"_{c}")["v"].alias(c) for c, _ in columns]))

    removed_by = result.ingested.select(F.col("seq").alias("death"), "entity")
    ends = broadcast_if_small(materialize(
        result.scores.deaths.join(removed_by, "death")
        .select("id", "death", F.when(F.col("entity") == "scores", F.lit("delete"))
                .otherwise(F.lit("student_delete")).alias("_end"))), BROADCAST_ROWS)
    return (single.unionByName(several).join(ends, "id", "left")
            .select(F.col("id").alias("score_id"), "version", "from_seq",
                    F.coalesce("to_seq", "death").alias("to_seq"),
                    F.when(F.col("to_seq").isNotNull(), F.lit("update")).otherwise(F.col("_end")).alias("ended_by"),
                    *[c for c, _ in columns]))
