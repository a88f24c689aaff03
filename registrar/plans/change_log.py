"""End-to-end write jobs: the whole feed over all five tables, and the per-workflow jobs.

``apply_change_log`` gives the same statuses, ids and tables as applying every change of
the feed one at a time in seq order, including the effects that cross tables:

* a students insert also creates the student's account (next users id, in seq order);
* a successful students update with a non-empty code renames all that student's accounts;
* a students delete first removes the student's accounts and the scores that belong to
  the student at that moment, even when the student row is already gone.

The last rule needs each score row's student over time: its initial student and the
student_id values later updates give it. Only rows that are moved, or that belong to a deleted
student from the start, are followed, so most of the scores table is only read past.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.columns import read_as
from registrar.operators.accounts import (_as_users, apply_renames, cascade_remove,
                                          code_renames, provisioned_accounts)
from registrar.operators.changes import (BROADCAST_ROWS, ENTITY_COLUMNS, EntityChanges,
                                         EntityResult, entity_changes, feed_stats, field, ingest_changes,
                                         names, next_id_of, next_ids_of, store_ingested)
from registrar.operators.common import broadcast_if_small, materialize
from registrar.operators.notify import OUTBOX_COLUMNS, added_messages, updated_messages

ENTITIES = ("students", "scores", "courses", "semesters")
OUTCOME_COLUMNS = ["seq", "entity", "op", "target_id", "status", "new_id"]


@dataclass
class ChangeLogResult:
    outcomes: DataFrame            # seq, entity, op, target_id, status, new_id
    tables: dict[str, DataFrame]   # students, users, semesters, courses, scores
    rejected: DataFrame            # unusable changes, parsed, with their error
    ingested: DataFrame            # all changes, parsed
    scores: EntityResult           # what the feed did to the scores
    changed_ids: dict[str, Callable[[], DataFrame]]   # per table, the ids of added, updated and removed rows


def _student_deletes(ingested: DataFrame) -> DataFrame:
    """(sid, dseq) for every students delete with a target, successful or not."""
    return (entity_changes(ingested, "students", ("delete",))
            .where(F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("sid"), F.col("seq").alias("dseq")))


def score_cascade_deaths(scores: DataFrame, sc: EntityChanges,
                         student_deletes: DataFrame,
                         student_changes: int | None = None) -> DataFrame:
    """(id, death): the first students delete that hits each score row, i.e. whose target
    equals the row's student_id at that moment and which comes after the row's birth."""
    initial = (scores.select("id", F.lit(None).cast("bigint").alias("start"),
                             F.col("student_id").alias("v"))
               .unionByName(sc.inserted.select(
                   F.col("new_id").alias("id"), F.col("seq").alias("start"),
                   read_as(field(F.col("fields"), "student_id"), "bigint").alias("v"))))
    moves = (sc.targeted.where((F.col("op") == "update") & F.col("usable")
                               & names(F.col("fields"), "student_id"))
             .select(F.col("target_id").alias("id"), F.col("seq").alias("start"),
                     read_as(field(F.col("fields"), "student_id"), "bigint").alias("v"))
             .join(sc.lifetimes, "id")
             .where(F.col("birth").isNull() | (F.col("start") > F.col("birth")))
             .drop("birth"))
    hit_students = student_deletes.select("sid").distinct()
    # Deleted students come from the feed; with few enough students changes the set is
    # broadcast without a separate size check.
    hit_students = (F.broadcast(hit_students)
                    if student_changes is not None and student_changes <= BROADCAST_ROWS
                    else broadcast_if_small(hit_students, BROADCAST_ROWS))
    # A row that no update moves has one version, which counts only if its student is deleted. So the
    # table is read once, and only moved rows are followed through all their versions.
    moved = broadcast_if_small(moves.select(F.col("id").alias("_moved")).distinct(), BROADCAST_ROWS)
    first = (initial.join(hit_students, initial["v"] == hit_students["sid"], "left")
             .join(moved, F.col("id") == F.col("_moved"), "left")
             .where(F.col("sid").isNotNull() | F.col("_moved").isNotNull()).select("id", "start", "v"))
    followed = first.unionByName(moves)
    w = Window.partitionBy("id").orderBy(F.col("start").asc_nulls_first())
    spans = followed.withColumn("end", F.lead("start").over(w))
    hit = (spans.join(student_deletes,
                      (spans["v"] == student_deletes["sid"])
                      & (spans["start"].isNull() | (student_deletes["dseq"] > spans["start"]))
                      & (spans["end"].isNull() | (student_deletes["dseq"] < spans["end"])))
           .groupBy("id").agg(F.min("dseq").alias("death")))
    return hit


def apply_change_log(students: DataFrame, users: DataFrame, semesters: DataFrame,
                     courses: DataFrame, scores: DataFrame, changes: DataFrame,
                     next_ids: dict[str, int] | None = None,
                     ingested: DataFrame | None = None) -> ChangeLogResult:
    """Apply the whole feed to the five tables; one outcome row per distinct seq."""
    next_ids = dict(next_ids or {})
    ing = ingested if ingested is not None else store_ingested(ingest_changes(changes))
    tables = {"students": students, "scores": scores, "courses": courses,
              "semesters": semesters}
    stats = feed_stats(ing)
    missing = {n: t for n, t in {**tables, "users": users}.items() if n not in next_ids}
    if missing:
        next_ids.update(next_ids_of(missing))
    engines = {e: EntityChanges(tables[e], entity_changes(ing, e), e, next_ids[e],
                                change_count=stats.get(e, (0, 1))[0],
                                scan_depth=stats.get(e, (0, 1))[1], store_steps=True)
               for e in ENTITIES}
    deletes = _student_deletes(ing)

    st = engines["students"].result()
    sc = engines["scores"].result(
        extra_deaths=score_cascade_deaths(scores, engines["scores"], deletes,
                                          stats.get("students", (0, 1))[0]))
    co = engines["courses"].result()
    se = engines["semesters"].result()

    accounts = provisioned_accounts(st.inserted, next_ids["users"],
                                    scan_depth=stats.get("students", (0, 1))[1])
    all_users = (users.withColumn("_birth", F.lit(None).cast("bigint"))
                 .unionByName(_as_users(accounts.withColumnRenamed("seq", "_birth"), users,
                                        keep=("_birth",))))
    gone = (all_users["student_id"] == deletes["sid"]) & (
        all_users["_birth"].isNull() | (deletes["dseq"] > all_users["_birth"]))
    survivors = all_users.join(deletes, gone, "left_anti").drop("_birth")
    renames = code_renames(st.applied_updates)
    new_users = apply_renames(survivors, renames)

    def changed_users() -> DataFrame:
        owners = broadcast_if_small(deletes.select("sid").union(renames.select("student_id")).distinct(), BROADCAST_ROWS)
        return (users.join(owners, users["student_id"] == owners["sid"], "left_semi").select("id")
                .unionByName(accounts.select("id")))

    outcomes = None
    for name, res in (("students", st), ("scores", sc), ("courses", co), ("semesters", se)):
        o = res.outcomes.withColumn("entity", F.lit(name)).select(OUTCOME_COLUMNS)
        outcomes = o if outcomes is None else outcomes.unionByName(o)
    other = (ing.where(~F.col("entity").isin(list(ENTITY_COLUMNS)))
             .select("seq", "entity", "op", "target_id", F.lit(500).alias("status"),
                     F.lit(None).cast("bigint").alias("new_id")))
    outcomes = outcomes.unionByName(other)
    return ChangeLogResult(
        outcomes=outcomes,
        tables={"students": st.table, "users": new_users, "semesters": se.table,
                "courses": co.table, "scores": sc.table},
        rejected=ing.where("NOT usable"), ingested=ing, scores=sc,
        changed_ids={"users": changed_users, "students": lambda: st.changed_ids, "scores": lambda: sc.changed_ids,
                     "courses": lambda: co.changed_ids, "semesters": lambda: se.changed_ids})


def score_write_notifications(changes: DataFrame, scores: DataFrame, users: DataFrame,
                              students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the feed's score changes in seq order; return (outbox, new scores table).

    Inserts notify when their student exists; updates notify when they took effect at
    their moment (counting earlier inserts and deletes of the feed)."""
    ing = materialize(entity_changes(ingest_changes(changes), "scores"))
    engine = EntityChanges(scores, ing, "scores")
    res = engine.result()
    added = added_messages(engine.inserts.where("usable"), users, students)
    updated = updated_messages(res.applied_updates, users)
    return added.unionByName(updated).select(OUTBOX_COLUMNS), res.table


def student_admission(changes: DataFrame, students: DataFrame,
                      users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add the feed's new students and their accounts.

    Returns (report, new students, new users); the report has one row per students
    insert: seq, status (200 or 500), student_id, user_id, username."""
    ing = materialize(entity_changes(ingest_changes(changes), "students", ("insert",)))
    engine = EntityChanges(students, ing, "students")
    res = engine.result()
    accounts = provisioned_accounts(res.inserted, next_id_of(users))
    report = (engine.inserts.select("seq", "usable")
              .join(accounts.select("seq", F.col("student_id"), F.col("id").alias("user_id"),
                                    "username"), "seq", "left")
              .select("seq", F.when(F.col("usable"), 200).otherwise(500).cast("int")
                      .alias("status"), "student_id", "user_id", "username"))
    return report, res.table, users.unionByName(_as_users(accounts, users))


def student_profile_update(changes: DataFrame, students: DataFrame,
                           users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply the feed's students updates and carry code changes over to the accounts.

    Returns (report of seq, target_id, status; new students; new users)."""
    ing = materialize(entity_changes(ingest_changes(changes), "students", ("update",)))
    res = EntityChanges(students, ing, "students").result()
    report = res.outcomes.select("seq", "target_id", "status")
    return report, res.table, apply_renames(users, code_renames(res.applied_updates))


def student_withdrawal(changes: DataFrame, students: DataFrame, users: DataFrame,
                       scores: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Delete the feed's targeted students with their scores and accounts.

    Returns (report of seq, target_id, status; the three new tables)."""
    ing = materialize(entity_changes(ingest_changes(changes), "students", ("delete",)))
    res = EntityChanges(students, ing, "students").result()
    targets = (ing.where(F.col("target_id").isNotNull())
               .select(F.col("target_id").alias("sid")).distinct())
    st, us, sc = cascade_remove(students, users, scores, targets)
    report = res.outcomes.select("seq", "target_id", "status")
    return report, {"students": st, "users": us, "scores": sc}
