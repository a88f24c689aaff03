"""Data-quality audits of the record tables and feeds.

All are anti-joins or grouped aggregates (partial aggregation before the shuffle), plus
one ordered scan for feed lateness done in bounded buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.columns import present
from registrar.operators.common import (broadcast_if_small, hot_keys, lookup_join,
                                        once_per_key, running_max_before, scan_depth)
from registrar.operators.reads import first_account_per_student

# (referring table, column, referenced table) of every reference between record tables.
REFERENCES = [
    ("scores", "student_id", "students"),
    ("scores", "semester_id", "semesters"),
    ("courses", "semester_id", "semesters"),
    ("courses", "teacher_id", "users"),
    ("users", "student_id", "students"),
]


def dangling_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL reference that names no row of the referenced table."""
    out = None
    for table, column, target in REFERENCES:
        keys = tables[target].select(F.col("id").alias("_ref"))
        if target == "semesters":
            keys = broadcast_if_small(keys)
        rows = tables[table].where(F.col(column).isNotNull())
        # Many rows may share one referenced id (a student with very many scores).
        hot = hot_keys(rows, column) if table == "scores" else {}
        missing = (lookup_join(rows, keys, column, "_ref", "left_anti", hot)
                   .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.col("id").alias("row_id"), F.col(column).alias("missing_id")))
        out = missing if out is None else out.unionByName(missing)
    return out


def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Exact usernames held by two or more accounts, with the lowest and highest id."""
    return (users.where(F.col("username").isNotNull()).groupBy("username")
            .agg(F.count(F.lit(1)).alias("accounts"), F.min("id").alias("first_user_id"),
                 F.max("id").alias("last_user_id"))
            .where(F.col("accounts") >= 2))


def duplicate_student_codes(students: DataFrame) -> DataFrame:
    """Exact non-empty student codes held by two or more students."""
    return (students.where(present("student_code")).groupBy("student_code")
            .agg(F.count(F.lit(1)).alias("students"), F.min("id").alias("min_id"),
                 F.max("id").alias("max_id"))
            .where(F.col("students") >= 2))


def duplicate_score_entries(scores: DataFrame) -> DataFrame:
    """Marks entered more than once for one student, semester and exact subject."""
    keys = ["student_id", "semester_id", "subject_name"]
    cond = F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull() & F.col(keys[2]).isNotNull()
    return (scores.where(cond).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("entries"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"), F.min("id").alias("first_id"))
            .where(F.col("entries") >= 2))


def students_unreachable(students: DataFrame, users: DataFrame) -> DataFrame:
    """Students no score notification can reach: no account, or a first account without
    a push token."""
    first = first_account_per_student(users).select(F.col("student_id").alias("_sid"),
                                                     "fcm_token")
    j = students.select("id").join(first, F.col("id") == F.col("_sid"), "left")
    reason = (F.when(F.col("_sid").isNull(), F.lit("no_account"))
               .when(~present("fcm_token"), F.lit("no_token")))
    return (j.select(F.col("id").alias("student_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def lateness(feed: DataFrame, key: str, name: str) -> DataFrame:
    """One summary row for a feed: distinct rows, late rows, rows over one hour late and
    the largest lateness in microseconds. A row's lateness is how far its ts lies behind
    the largest ts of the rows that arrived before it (arrival order = ``key`` order)."""
    rows = once_per_key(feed.select(key, "ts"), key)
    depth = scan_depth(feed, key)          # key range of the raw feed: no extra shuffle
    scanned = running_max_before(rows, key, "ts", "_seen", depth=depth)
    late_us = F.greatest(F.coalesce(F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("_seen")),
                                    F.lit(0)), F.lit(0))
    return (scanned.select(late_us.alias("_late"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_late") > 0, 1)).alias("late_rows"),
                 F.count(F.when(F.col("_late") > 3_600_000_000, 1)).alias("over_one_hour"),
                 F.coalesce(F.max("_late"), F.lit(0)).cast("bigint").alias("max_lateness_us"))
            .select(F.lit(name).alias("feed"), "*"))


def feed_lateness(changes: DataFrame, logins: DataFrame, requests: DataFrame) -> DataFrame:
    return (lateness(changes, "seq", "changes")
            .unionByName(lateness(logins, "attempt_id", "logins"))
            .unionByName(lateness(requests, "request_id", "requests")))


DANGLING_REFERENCES_SQL = """
SELECT 'scores' AS table_name, 'student_id' AS column_name, id AS row_id, student_id AS missing_id
FROM scores WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM students)
UNION ALL
SELECT 'scores', 'semester_id', id, semester_id FROM scores
WHERE semester_id IS NOT NULL AND semester_id NOT IN (SELECT id FROM semesters)
UNION ALL
SELECT 'courses', 'semester_id', id, semester_id FROM courses
WHERE semester_id IS NOT NULL AND semester_id NOT IN (SELECT id FROM semesters)
UNION ALL
SELECT 'courses', 'teacher_id', id, teacher_id FROM courses
WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'users', 'student_id', id, student_id FROM users
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM students)
"""

DUPLICATE_USERNAMES_SQL = """
SELECT username, count(*) AS accounts, min(id) AS first_user_id, max(id) AS last_user_id
FROM users WHERE username IS NOT NULL GROUP BY username HAVING count(*) >= 2
"""

DUPLICATE_STUDENT_CODES_SQL = """
SELECT student_code, count(*) AS students, min(id) AS min_id, max(id) AS max_id
FROM students WHERE student_code IS NOT NULL AND student_code <> ''
GROUP BY student_code HAVING count(*) >= 2
"""

DUPLICATE_SCORE_ENTRIES_SQL = """
SELECT student_id, semester_id, subject_name, count(*) AS entries, min(score) AS min_score,
       max(score) AS max_score, min(id) AS first_id
FROM scores
WHERE student_id IS NOT NULL AND semester_id IS NOT NULL AND subject_name IS NOT NULL
GROUP BY student_id, semester_id, subject_name HAVING count(*) >= 2
"""

STUDENTS_UNREACHABLE_SQL = """
WITH first AS (
  SELECT student_id, fcm_token FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY id) AS rn
    FROM users WHERE student_id IS NOT NULL) WHERE rn = 1)
SELECT s.id AS student_id,
       CASE WHEN f.student_id IS NULL THEN 'no_account' ELSE 'no_token' END AS reason
FROM students s LEFT JOIN first f ON s.id = f.student_id
WHERE f.student_id IS NULL OR f.fcm_token IS NULL OR f.fcm_token = ''
"""

FEED_LATENESS_SQL = """
WITH c AS (SELECT DISTINCT seq AS k, ts FROM changes),
     l AS (SELECT DISTINCT attempt_id AS k, ts FROM logins),
     r AS (SELECT DISTINCT request_id AS k, ts FROM requests),
     u AS (SELECT 'changes' AS feed, * FROM c UNION ALL SELECT 'logins', * FROM l
           UNION ALL SELECT 'requests', * FROM r),
     s AS (SELECT feed, ts, max(ts) OVER (PARTITION BY feed ORDER BY k
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM u),
     d AS (SELECT feed, greatest(coalesce(date_diff('microsecond', ts, seen), 0), 0) AS late
           FROM s)
SELECT feed, count(*) AS rows, count(*) FILTER (WHERE late > 0) AS late_rows,
       count(*) FILTER (WHERE late > 3600000000) AS over_one_hour,
       max(late) AS max_lateness_us
FROM d GROUP BY feed
"""


def change_feed_errors_daily(ingested: DataFrame) -> DataFrame:
    """Unusable changes per day, entity, op and reason, from ``ingest_changes`` output:
    what the write feed keeps getting wrong."""
    return (ingested.where(~F.col("usable"))
            .groupBy(F.to_date("ts").alias("day"), "entity", "op", "error")
            .agg(F.count(F.lit(1)).alias("changes")))


def marks_out_of_range(scores: DataFrame) -> DataFrame:
    """Per semester: all marks, and those missing, outside 0 to 10, or inside it but not
    in quarter steps. Marks are meant to be 0 to 10 in steps of 0.25."""
    s = F.col("score")
    inside = (s >= 0) & (s <= 10)
    return (scores.groupBy("semester_id")
            .agg(F.count(F.lit(1)).alias("marks"),
                 F.count(F.when(s.isNull(), 1)).alias("missing"),
                 F.count(F.when(~inside, 1)).alias("out_of_range"),
                 F.count(F.when(inside & (s * 4 != F.floor(s * 4)), 1)).alias("off_step")))


MARKS_OUT_OF_RANGE_SQL = """
SELECT semester_id, count(*) AS marks,
       count(*) FILTER (WHERE score IS NULL) AS missing,
       count(*) FILTER (WHERE score < 0 OR score > 10) AS out_of_range,
       count(*) FILTER (WHERE score >= 0 AND score <= 10 AND score * 4 <> floor(score * 4))
         AS off_step
FROM scores GROUP BY semester_id
"""


def score_distribution_by_subject(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per exact subject name and semester: the count of valid marks (0 to 10), their
    approximate quartiles, and how many marks were missing or out of range.

    The quartiles come from ``percentile_approx``, a mergeable sketch: partial sketches
    are built before the shuffle, so a subject with very many marks is not gathered in
    one place. With ``accuracy`` a, each quartile is within about 1/a of the exact rank.
    """
    s = F.col("score")
    valid = (s >= 0) & (s <= 10)
    marks = F.when(valid, s)
    q = F.percentile_approx(marks, [0.25, 0.5, 0.75], accuracy)
    return (scores.where(F.col("subject_name").isNotNull())
            .groupBy("subject_name", "semester_id")
            .agg(F.count(marks).alias("marks"), q.alias("_q"),
                 F.count(F.when(~valid | s.isNull(), 1)).alias("invalid"))
            .select("subject_name", "semester_id", "marks",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("p75"), "invalid"))
