"""Student accounts that follow student writes: provisioning, renames and the cascade.

* A new student gets one login account: username = the student code as given, role
  ``student``, no password (set out of band) and no push token.
* A successful change of a student's code to a non-empty text renames every account of
  that student; an empty or NULL code renames nothing.
* Deleting a student removes their scores and accounts first, even when the student row
  is already gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.columns import is_exactly, present
from registrar.operators.changes import (EntityChanges, entity_changes, field, ingest_changes,
                                         names, next_id_of)
from registrar.operators.common import broadcast_if_small, materialize, number_in_order

USER_COLUMNS = ["id", "username", "password", "role", "student_id", "fcm_token"]


def provisioned_accounts(new_students: DataFrame, next_user_id: int,
                         scan_depth: int | None = None) -> DataFrame:
    """Accounts for new students. ``new_students`` has seq, new_id and fields (the usable
    students inserts). Returns seq, id, username, password, role, student_id, fcm_token."""
    numbered = number_in_order(new_students.select("seq", "new_id", "fields"), "seq",
                               next_user_id, out_col="user_id", depth=scan_depth)
    return numbered.select(
        "seq", F.col("user_id").alias("id"),
        field(F.col("fields"), "student_code").alias("username"),
        F.lit(None).cast("string").alias("password"), F.lit("student").alias("role"),
        F.col("new_id").alias("student_id"), F.lit(None).cast("string").alias("fcm_token"))


def _as_users(accounts: DataFrame, users: DataFrame, keep=()) -> DataFrame:
    """Accounts shaped like ``users`` (extra users columns NULL), plus ``keep`` columns."""
    types = dict(users.dtypes)
    return accounts.select([F.col(c).cast(types[c]).alias(c) if c in accounts.columns
                            else F.lit(None).cast(types[c]).alias(c) for c in users.columns]
                           + [F.col(k) for k in keep])


def accounts_provision(users: DataFrame, students: DataFrame, changes: DataFrame,
                       next_id: int | None = None,
                       next_student_id: int | None = None) -> DataFrame:
    """The users table after adding one account per usable students insert of the feed."""
    ing = materialize(entity_changes(ingest_changes(changes), "students", ("insert",)))
    new_students = EntityChanges(students, ing, "students", next_student_id).inserted
    start = next_id_of(users) if next_id is None else next_id
    return users.unionByName(_as_users(provisioned_accounts(new_students, start), users))


def code_renames(student_updates: DataFrame) -> DataFrame:
    """(student_id, new_username): the code of the last successful update per student that
    sets a non-empty code. ``student_updates`` has seq, target_id, fields of the updates
    that took effect."""
    code = field(F.col("fields"), "student_code")
    return (student_updates.where(names(F.col("fields"), "student_code") & present(code))
            .groupBy(F.col("target_id").alias("student_id"))
            .agg(F.max_by(code, F.col("seq")).alias("new_username")))


def apply_renames(users: DataFrame, renames: DataFrame) -> DataFrame:
    r = renames.withColumnRenamed("student_id", "_rid")
    joined = users.join(r, users["student_id"] == r["_rid"], "left")
    return joined.select([F.coalesce(F.col("new_username"), F.col("username")).alias(c)
                          if c == "username" else F.col(c) for c in users.columns])


def usernames_sync(users: DataFrame, students: DataFrame, changes: DataFrame) -> DataFrame:
    """Users after renaming the accounts of students whose code the feed's updates set to
    a non-empty text (last such change wins; only changes to existing students count)."""
    ing = entity_changes(ingest_changes(changes), "students", ("update",))
    applied = (ing.where("usable")
               .join(students.select(F.col("id").alias("target_id")), "target_id", "left_semi"))
    return apply_renames(users, code_renames(applied))


def accounts_reconcile(users: DataFrame, students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend accounts that do not follow their student record; return (report, new users table).

    The report has one row per account to mend: ``remove`` when its student does not exist,
    ``rename`` when its username is not the student's non-empty code, and ``create`` for a
    student with a code (even an empty one) but no account. New ids follow the students' ids.
    """
    owners = students.select(F.col("id").alias("_sid"), "student_code")
    code = F.col("student_code")
    action = (F.when(F.col("_sid").isNull(), F.lit("remove"))
               .when(present(code) & ~F.col("username").eqNullSafe(code), F.lit("rename")))
    mended = (users.where(F.col("student_id").isNotNull())
              .join(owners, F.col("student_id") == F.col("_sid"), "left")
              .withColumn("action", action).where(F.col("action").isNotNull())
              .select(F.col("id").alias("user_id"), "action", "student_id", F.col("username").alias("old_username"),
                      F.when(F.col("action") == "rename", code).alias("new_username")))
    taken = users.select(F.col("student_id").alias("_sid")).distinct()
    alone = (owners.where(code.isNotNull()).join(taken, "_sid", "left_anti")
             .select(F.col("_sid").alias("student_id"), code.alias("new_username")))
    created = number_in_order(alone, "student_id", next_id_of(users), out_col="user_id")
    report = materialize(mended.unionByName(created.select(
        "user_id", F.lit("create").alias("action"), "student_id", F.lit(None).cast("string").alias("old_username"),
        "new_username")))

    is_new = F.col("action") == "create"
    fixes = broadcast_if_small(report.where(~is_new).select(F.col("user_id").alias("_uid"), "action", "new_username"))
    kept = (users.join(fixes, users["id"] == fixes["_uid"], "left")
            .where(~is_exactly("action", "remove"))
            .select([F.coalesce("new_username", "username").alias(c) if c == "username" else F.col(c)
                     for c in users.columns]))
    accounts = report.where(is_new).select(F.col("user_id").alias("id"), F.col("new_username").alias("username"),
                                           F.lit("student").alias("role"), "student_id")
    return report, kept.unionByName(_as_users(accounts, users))


def deleted_student_ids(changes: DataFrame) -> DataFrame:
    """Distinct non-NULL targets of the feed's students deletes."""
    return (entity_changes(ingest_changes(changes), "students", ("delete",))
            .where(F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("sid")).distinct())


def cascade_remove(students: DataFrame, users: DataFrame, scores: DataFrame,
                   targets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the targeted students with all their scores and accounts (anti-joins against
    the requested ids, whether or not the student row exists). The targets come from the
    feed, so they are broadcast after a size check and the tables are not shuffled."""
    targets = broadcast_if_small(targets, 500_000)
    new_students = students.join(targets, students["id"] == targets["sid"], "left_anti")
    new_users = users.join(targets, users["student_id"] == targets["sid"], "left_anti")
    new_scores = scores.join(targets, scores["student_id"] == targets["sid"], "left_anti")
    return new_students, new_users, new_scores


def students_delete_cascade(students: DataFrame, users: DataFrame, scores: DataFrame,
                            changes: DataFrame) -> DataFrame:
    """(table_name, id) of every row left in students, users and scores after the feed's
    students deletes with their cascade."""
    st, us, sc = cascade_remove(students, users, scores, deleted_student_ids(changes))
    return (st.select(F.lit("students").alias("table_name"), "id")
            .unionByName(us.select(F.lit("users").alias("table_name"), "id"))
            .unionByName(sc.select(F.lit("scores").alias("table_name"), "id")))


ACCOUNTS_RECONCILE_SQL = """
SELECT u.id AS user_id, CASE WHEN s.id IS NULL THEN 'remove' ELSE 'rename' END AS action, u.student_id,
       u.username AS old_username, s.student_code AS new_username
FROM users u LEFT JOIN students s ON u.student_id = s.id
WHERE u.student_id IS NOT NULL
  AND (s.id IS NULL OR (s.student_code <> '' AND u.username IS DISTINCT FROM s.student_code))
UNION ALL
SELECT (SELECT max(id) FROM users) + row_number() OVER (ORDER BY id), 'create', id, NULL, student_code
FROM students
WHERE student_code IS NOT NULL AND id NOT IN (SELECT student_id FROM users WHERE student_id IS NOT NULL)
"""

STUDENTS_DELETE_CASCADE_SQL = """
WITH t AS (SELECT DISTINCT target_id AS sid FROM changes
           WHERE entity = 'students' AND op = 'delete' AND target_id IS NOT NULL)
SELECT 'students' AS table_name, id FROM students WHERE id NOT IN (SELECT sid FROM t)
UNION ALL
SELECT 'users', id FROM users WHERE student_id IS NULL OR student_id NOT IN (SELECT sid FROM t)
UNION ALL
SELECT 'scores', id FROM scores WHERE student_id IS NULL OR student_id NOT IN (SELECT sid FROM t)
"""
