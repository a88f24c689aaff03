"""Role-scoped reads of students and scores, the course catalog and the semester list.

Each read is a projection or filter that Catalyst pushes into the table scan; the catalog
adds two lookups by key. A caller is described by its role and its student id. Only the
exact role ``student`` is scoped to its own rows; every other role, NULL included, reads
everything (the service fails open, and these reads keep that rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.columns import is_exactly, optional_filter_key
from registrar.operators.common import broadcast_if_small

STUDENT_ROLE = "student"
ADMIN_ROLE = "admin"


def students_all(students: DataFrame) -> DataFrame:
    """Every student row with all its columns, unchanged."""
    return students


def students_visible(students: DataFrame, role: str | None,
                     principal_student_id: int | None) -> DataFrame:
    """A student sees only their own row (none when their student id is NULL); any other
    role sees every row."""
    if role == STUDENT_ROLE:
        if principal_student_id is None:
            return students.where(F.lit(False))
        return students.where(F.col("id") == F.lit(principal_student_id).cast("bigint"))
    return students_all(students)


def _equals_filter(column: str, param: str | None):
    active, value = optional_filter_key(param)
    if not active:
        return None
    if value is None:
        return F.lit(False)
    return F.col(column) == F.lit(value).cast("bigint")


def scores_search(scores: DataFrame, student_filter: str | None = None,
                  semester_filter: str | None = None) -> DataFrame:
    """Scores matching optional raw-text filters on student and semester, joined by AND.

    An absent or empty parameter means no filter; text that is not a base-10 whole
    number matches nothing; a NULL column never matches an active filter.
    """
    out = scores
    for column, param in (("student_id", student_filter), ("semester_id", semester_filter)):
        cond = _equals_filter(column, param)
        if cond is not None:
            out = out.where(cond)
    return out


def scores_visible(scores: DataFrame, role: str | None, principal_student_id: int | None,
                   student_filter: str | None = None,
                   semester_filter: str | None = None) -> DataFrame:
    """A student gets all their own scores, whatever filters they pass; any other role
    gets ``scores_search`` with the filters."""
    if role == STUDENT_ROLE:
        if principal_student_id is None:
            return scores.where(F.lit(False))
        return scores.where(F.col("student_id") == F.lit(principal_student_id).cast("bigint"))
    return scores_search(scores, student_filter, semester_filter)


def user_by_username(users: DataFrame, username: str | None) -> DataFrame:
    """The account with the lowest id among those whose username equals ``username``
    exactly; zero or one row, password never returned."""
    cols = [c for c in users.columns if c != "password"]
    if username is None:
        return users.select(cols).where(F.lit(False))
    return (users.where(F.col("username") == F.lit(username))
                 .orderBy("id").limit(1).select(cols))


def semesters_latest_first(semesters: DataFrame) -> DataFrame:
    """All semesters, latest start date first, undated last, ties by id descending."""
    return semesters.orderBy(F.col("start_date").desc_nulls_last(), F.col("id").desc())


def _catalog(courses: DataFrame, semesters: DataFrame, users: DataFrame) -> DataFrame:
    # Semesters is a small dimension: broadcast it after a bounded size check. Users grows
    # with the data, so its join is left to the planner and adaptive execution.
    sem = broadcast_if_small(semesters.select(F.col("id").alias("_sem_id"),
                                              F.col("name").alias("semester_name")))
    teachers = users.select(F.col("id").alias("_teacher_id"),
                            F.col("username").alias("teacher_name"))
    return (courses
            .join(sem, courses["semester_id"] == sem["_sem_id"], "left")
            .join(teachers, courses["teacher_id"] == teachers["_teacher_id"], "left")
            .drop("_sem_id", "_teacher_id"))


def course_catalog(courses: DataFrame, semesters: DataFrame, users: DataFrame) -> DataFrame:
    """Every course with its semester name and teacher username, newest id first."""
    return _catalog(courses, semesters, users).orderBy(F.col("id").desc())


def course_catalog_by_semester(courses: DataFrame, semesters: DataFrame, users: DataFrame,
                               semester_filter: str | None) -> DataFrame:
    """The catalog restricted to courses whose own semester_id equals the raw parameter
    (absent or empty: every course). The filter runs before the lookups, so it reaches
    the courses scan."""
    cond = _equals_filter("semester_id", semester_filter)
    if cond is not None:
        courses = courses.where(cond)
    return course_catalog(courses, semesters, users)


def course_roster_by_semester(courses: DataFrame, semesters: DataFrame, users: DataFrame) -> DataFrame:
    """Every course with its semester's name and its teacher's account: username, raw role, and
    whether that role is anything but exactly 'teacher' (NULL when there is no such account)."""
    sem = broadcast_if_small(semesters.select(F.col("id").alias("semester_id"), F.col("name").alias("semester_name")))
    teachers = users.select(F.col("id").alias("_account"), F.col("username").alias("teacher_name"),
                            F.col("role").alias("teacher_role"))
    return (courses.join(sem, "semester_id", "left")
            .join(teachers, F.col("teacher_id") == F.col("_account"), "left")
            .select("semester_id", "semester_name", F.col("id").alias("course_id"), F.col("name").alias("course_name"),
                    "teacher_id", "teacher_name", "teacher_role",
                    F.when(F.col("_account").isNotNull(), ~is_exactly("teacher_role", "teacher")).alias("not_teacher")))


def student_transcripts(students: DataFrame, scores: DataFrame, semesters: DataFrame) -> DataFrame:
    """One row per student with the list of all marks, latest semester first (marks of missing or
    undated semesters last), then by semester id descending and score id. Students without marks
    have an empty list."""
    sem = broadcast_if_small(semesters.select(F.col("id").alias("semester_id"), F.col("name").alias("semester_name"),
                                              F.unix_date("start_date").alias("_day")))
    # Ascending order of the bitwise complement is descending order of the number, without overflow.
    latest_first = [x for c in ("_day", "semester_id") for x in
                    (F.col(c).isNull().alias(f"no_{c}"), F.coalesce(F.bitwise_not(F.col(c)), F.lit(0)).alias(f"by_{c}"))]
    mark = F.struct(F.col("id").alias("score_id"), "semester_id", "semester_name", "subject_name", "score")
    marks = (scores.where(F.col("student_id").isNotNull()).join(sem, "semester_id", "left")
             .groupBy("student_id")
             .agg(F.array_sort(F.collect_list(F.struct(*latest_first, "id", mark.alias("mark")))).alias("_marks")))
    return (students.join(marks, students["id"] == marks["student_id"], "left")
            .select(students["id"].alias("student_id"), "student_code", "full_name", "major",
                    F.coalesce(F.col("_marks.mark"), F.array().cast(
                        "array<struct<score_id:bigint,semester_id:bigint,semester_name:string,"
                        "subject_name:string,score:double>>")).alias("marks")))


def student_contacts(users: DataFrame, students: DataFrame) -> DataFrame:
    """Token and full name of every account whose student_id names an existing student."""
    s = students.select(F.col("id").alias("_sid"), "full_name")
    return (users.where(F.col("student_id").isNotNull())
                 .join(s, users["student_id"] == s["_sid"], "inner")
                 .select(F.col("id").alias("user_id"), "student_id", "fcm_token", "full_name"))


def first_account_per_student(users: DataFrame) -> DataFrame:
    """The lowest-id account of each non-NULL student_id, chosen before its token is
    looked at. An aggregate (with map-side partial aggregation) rather than a window, so a
    student with very many accounts is not gathered into one task."""
    pick = F.min_by(F.struct(F.col("id").alias("user_id"), "username", "fcm_token"), F.col("id"))
    return (users.where(F.col("student_id").isNotNull())
                 .groupBy("student_id").agg(pick.alias("a"))
                 .select("student_id", "a.user_id", "a.username", "a.fcm_token"))


# Expected-result SQL (DuckDB) for the reads above, over views named after the tables.
STUDENTS_ALL_SQL = "SELECT id, student_code, full_name, major FROM students"

COURSE_ROSTER_BY_SEMESTER_SQL = """
SELECT c.semester_id, s.name AS semester_name, c.id AS course_id, c.name AS course_name, c.teacher_id,
       u.username AS teacher_name, u.role AS teacher_role,
       CASE WHEN u.id IS NOT NULL THEN u.role IS DISTINCT FROM 'teacher' END AS not_teacher
FROM courses c LEFT JOIN semesters s ON c.semester_id = s.id LEFT JOIN users u ON c.teacher_id = u.id
"""

SEMESTERS_LATEST_FIRST_SQL = """
SELECT id, name, start_date FROM semesters ORDER BY start_date DESC NULLS LAST, id DESC
"""

STUDENT_CONTACTS_SQL = """
SELECT u.id AS user_id, u.student_id, u.fcm_token, s.full_name
FROM users u JOIN students s ON u.student_id = s.id
"""

FIRST_ACCOUNT_PER_STUDENT_SQL = """
SELECT student_id, id AS user_id, username, fcm_token FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY id) AS rn
  FROM users WHERE student_id IS NOT NULL) WHERE rn = 1
"""

SCORES_OF_SEMESTER_14_SQL = "SELECT * FROM scores WHERE semester_id = 14"

ADMIN_ACCOUNT_SQL = """
SELECT id, username, role, student_id, fcm_token FROM users
WHERE username = 'admin' ORDER BY id LIMIT 1
"""

ALL_SCORES_SQL = "SELECT * FROM scores"
