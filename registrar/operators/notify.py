"""Score notifications: an outbox row for each score write a student should hear about.

A message goes to the student's first account (lowest users.id with that student_id), and
only when that account has a push token; a later account's token is never used instead.
Sending is out of scope: the outbox is the product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.columns import nfc, present, read_as
from registrar.operators.changes import entity_changes, field, ingest_changes, names
from registrar.operators.common import hot_keys, lookup_join, materialize
from registrar.operators.reads import first_account_per_student

# Push titles and message templates, in NFC form ({} is the subject name).
ADDED_TITLE = nfc("Điểm mới")
ADDED_MESSAGE = nfc("Môn {} đã được nhập điểm")
UPDATED_TITLE = nfc("Điểm đã cập nhật")
UPDATED_MESSAGE = nfc("Môn {} đã được cập nhật điểm")

OUTBOX_COLUMNS = ["seq", "student_id", "fcm_token", "title", "message"]


def subject_text(fields: Column) -> Column:
    """The subject as the message prints it: the text, 'null' for an explicit JSON null,
    'undefined' when the body does not name it."""
    return (F.when(~names(fields, "subject_name"), F.lit("undefined"))
             .otherwise(F.coalesce(field(fields, "subject_name"), F.lit("null"))))


def _message(template: str, fields: Column) -> Column:
    before, after = template.split("{}")
    return F.concat(F.lit(before), subject_text(fields), F.lit(after))


def reachable_tokens(users: DataFrame) -> DataFrame:
    """(student_id, fcm_token) of each student whose first account has a token."""
    return (first_account_per_student(users).where(present("fcm_token"))
            .select(F.col("student_id").alias("_to"), "fcm_token"))


def outbox_rows(writes: DataFrame, users: DataFrame, title: str, template: str) -> DataFrame:
    """Outbox rows for score writes (seq, fields, student_id) whose student is reachable.
    The writes are stored first, since they are read twice: for students written to very
    often, and for the join."""
    tokens = reachable_tokens(users)
    hot = {}
    if not writes.isStreaming:
        writes = materialize(writes)
        hot = hot_keys(writes, "student_id")
    return (lookup_join(writes, tokens, "student_id", "_to", "inner", hot)
            .select("seq", "student_id", "fcm_token", F.lit(title).alias("title"),
                    _message(template, F.col("fields")).alias("message")))


def body_student(ingested: DataFrame) -> DataFrame:
    return ingested.withColumn(
        "student_id", read_as(field(F.col("fields"), "student_id"), "bigint"))


def added_messages(score_inserts: DataFrame, users: DataFrame, students: DataFrame) -> DataFrame:
    """Messages for usable score inserts (seq, fields) whose body student exists."""
    w = body_student(score_inserts).where(F.col("student_id").isNotNull())
    w = w.join(students.select(F.col("id").alias("student_id")), "student_id", "left_semi")
    return outbox_rows(w, users, ADDED_TITLE, ADDED_MESSAGE)


def updated_messages(score_updates: DataFrame, users: DataFrame) -> DataFrame:
    """Messages for applied score updates (seq, fields) that name a student in the body."""
    w = body_student(score_updates).where(F.col("student_id").isNotNull())
    return outbox_rows(w, users, UPDATED_TITLE, UPDATED_MESSAGE)


def notify_score_added(changes: DataFrame, users: DataFrame, students: DataFrame) -> DataFrame:
    """Outbox rows for the feed's usable score inserts."""
    ins = materialize(entity_changes(ingest_changes(changes), "scores", ("insert",))
                      .where("usable"))
    return added_messages(ins, users, students)


def notify_score_updated(changes: DataFrame, users: DataFrame, scores: DataFrame) -> DataFrame:
    """Outbox rows for the feed's usable score updates whose target is a row of scores."""
    upd = materialize(entity_changes(ingest_changes(changes), "scores", ("update",))
                      .where("usable")
                      .join(scores.select(F.col("id").alias("target_id")), "target_id",
                            "left_semi"))
    return updated_messages(upd, users)


def notify_writes(ingested: DataFrame, users: DataFrame, students: DataFrame,
                  scores: DataFrame) -> DataFrame:
    """Both kinds of message from one pass over ingested changes: usable score inserts
    whose body student exists, and usable score updates whose target is a row of
    ``scores``. Only row-local work and lookups against the tables, so it also runs on a
    stream (stream-static joins)."""
    w = body_student(ingested.where((F.col("entity") == "scores") & F.col("usable")
                                    & F.col("op").isin("insert", "update")))
    w = w.where(F.col("student_id").isNotNull())
    known_students = students.select(F.col("id").alias("_st"), F.lit(True).alias("_st_ok"))
    known_scores = scores.select(F.col("id").alias("_sc"), F.lit(True).alias("_sc_ok"))
    tokens = reachable_tokens(users)
    j = (w.join(tokens, w["student_id"] == tokens["_to"], "inner")
          .join(known_students, F.col("student_id") == F.col("_st"), "left")
          .join(known_scores, F.col("target_id") == F.col("_sc"), "left"))
    inserted = F.col("op") == "insert"
    keep = ((inserted & F.col("_st_ok").isNotNull())
            | (~inserted & F.col("_sc_ok").isNotNull()))
    title = F.when(inserted, F.lit(ADDED_TITLE)).otherwise(F.lit(UPDATED_TITLE))
    message = F.when(inserted, _message(ADDED_MESSAGE, F.col("fields"))).otherwise(
        _message(UPDATED_MESSAGE, F.col("fields")))
    return j.where(keep).select("seq", "student_id", "fcm_token", title.alias("title"),
                                message.alias("message"))
