"""Runnable jobs: each reads the tables it needs from ``source`` and returns its result DataFrame.
``source`` is a folder of Parquet tables, one ``<name>.parquet`` each, or a ``Database``.

Jobs that write (exports, new table versions) put their output in a new folder under the
session's checkpoint folder and return what they read back from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import access as A
from registrar.operators import accounts as U
from registrar.operators import changes as C
from registrar.operators import marks as M
from registrar.operators import notify as N
from registrar.operators import quality as Q
from registrar.operators import reads as R
from registrar.operators.common import materialize
from registrar.plans import access_tables as T
from registrar.plans import change_log as L
from registrar.plans import feed_reports as H
from registrar.session import work_folder
from registrar.sources import files as io
from registrar.sources.layout import order_for_filters
from registrar.sources.tables import RECORD_TABLES
from registrar.sources.tables import load_tables as _load_tables
from registrar.sources.tables import read_table
from registrar.sources.versions import RangedTable
from registrar.streaming.store import BatchStore


def _t(spark, source, *names):
    out = [read_table(spark, source, n) for n in names]
    return out[0] if len(out) == 1 else out


def _written(spark, label, **frames) -> DataFrame:
    """Write each frame to its own folder below a new one; return the first, read back."""
    base = work_folder(spark, label)
    for name, df in frames.items():
        io.write_table(df, f"{base}/{name}")
    return spark.read.parquet(f"{base}/{next(iter(frames))}")


# Reads

def students_all(spark: SparkSession, source: str) -> DataFrame:
    return R.students_all(_t(spark, source, "students"))


def students_visible(spark, source, role: str | None = None,
                     principal_student_id: int | None = None) -> DataFrame:
    """Defaults to a caller with no role, which (failing open) sees every student."""
    return R.students_visible(_t(spark, source, "students"), role, principal_student_id)


def scores_search(spark, source, student_filter: str | None = None,
                  semester_filter: str | None = "14") -> DataFrame:
    return R.scores_search(_t(spark, source, "scores"), student_filter, semester_filter)


def scores_visible(spark, source, role: str | None = "teacher",
                   principal_student_id: int | None = None,
                   student_filter: str | None = "", semester_filter: str | None = "14"):
    return R.scores_visible(_t(spark, source, "scores"), role, principal_student_id,
                            student_filter, semester_filter)


def user_by_username(spark, source, username: str | None = "admin") -> DataFrame:
    return R.user_by_username(_t(spark, source, "users"), username)


def course_catalog(spark, source) -> DataFrame:
    return R.course_catalog(*_t(spark, source, "courses", "semesters", "users"))


def course_catalog_by_semester(spark, source, semester_filter: str | None = "16") -> DataFrame:
    return R.course_catalog_by_semester(*_t(spark, source, "courses", "semesters", "users"),
                                        semester_filter)


def student_contacts(spark, source) -> DataFrame:
    return R.student_contacts(*_t(spark, source, "users", "students"))


def first_account_per_student(spark, source) -> DataFrame:
    return R.first_account_per_student(_t(spark, source, "users"))


def semesters_latest_first(spark, source) -> DataFrame:
    return R.semesters_latest_first(_t(spark, source, "semesters"))


# Sources and sinks

def load_tables(spark, source) -> DataFrame:
    return _load_tables(spark, source)


def export_json(spark, source, student_filter=None, semester_filter=None) -> DataFrame:
    result = R.scores_search(_t(spark, source, "scores"), student_filter, semester_filter)
    path = io.export_json(result, work_folder(spark, "scores-export"))
    return io.read_json_export(spark, path, result)


def write_table(spark, source) -> DataFrame:
    """The scores after the feed's inserts, laid out so that a student's and a semester's scores are both
    found by reading little."""
    scores, changes = _t(spark, source, "scores", "changes")
    table = materialize(C.apply_changes(scores, changes, "scores", ("insert",)).table)
    path = io.write_table(order_for_filters(table, ["student_id", "semester_id"]),
                          work_folder(spark, "scores-version"))
    return spark.read.parquet(path)


def student_transcripts(spark, source) -> DataFrame:
    """Written as one JSON object per student, NULL fields kept, and read back."""
    result = R.student_transcripts(*_t(spark, source, "students", "scores", "semesters"))
    path = io.export_json(result, work_folder(spark, "student-transcripts"))
    return io.read_json_export(spark, path, result)


def course_roster_by_semester(spark, source) -> DataFrame:
    return R.course_roster_by_semester(*_t(spark, source, "courses", "semesters", "users"))


def course_catalog_export(spark, source, semester_filter: str | None = None) -> DataFrame:
    cat = R.course_catalog_by_semester(*_t(spark, source, "courses", "semesters", "users"),
                                       semester_filter)
    path = io.export_json(cat, work_folder(spark, "catalog-export"))
    return io.read_json_export(spark, path, cat, in_file_order=True)


# Change feed

def ingest_changes(spark, source) -> DataFrame:
    """The parsed feed. Unusable changes are also written apart, with their reason (quarantine)."""
    parsed = _written(spark, "ingested", changes=C.ingest_changes(_t(spark, source, "changes")))
    _written(spark, "quarantine", changes=parsed.where("NOT usable"))
    return parsed


def change_outcomes(spark, source, entity: str = "scores") -> DataFrame:
    return C.change_outcomes(_t(spark, source, entity), _t(spark, source, "changes"), entity)


def _apply(spark, source, entity, op, next_id=None, versions=None) -> DataFrame:
    """The whole table of ``entity`` after the feed's changes of one kind.

    It is written to a new folder, beside the status and new id of each change (outcomes). If
    ``versions`` names a folder, the changes apply to the last version kept there (at first, to the
    table of ``source``), and the next one writes only the ranges of ids that changed."""
    table, changes = _t(spark, source, entity, "changes")
    if not versions:
        result = C.apply_changes(table, changes, entity, (op,), next_id)
        return _written(spark, f"{entity}_{op}", **{entity: result.table, "outcomes": result.outcomes})
    store = BatchStore(spark, versions)
    last = store.last() or {"paths": {}}
    old = RangedTable(table, last["paths"].get(entity))
    result = C.apply_changes(old.read(), changes, entity, (op,), next_id)
    number = max(store.markers(), default=-1) + 1
    folder = store.new_folder(number)
    io.write_table(result.outcomes, f"{folder}/outcomes")
    new = old.replace(result.table, result.changed_ids, f"{folder}/{entity}")
    store.commit(number, {"folder": folder, "outputs": ["outcomes"], "paths": last["paths"] | {entity: new.paths}})
    return new.read()


def _entity_job(entity, op):
    if op == "insert":
        def job(spark, source, next_id: int | None = None, versions: str | None = None) -> DataFrame:
            return _apply(spark, source, entity, op, next_id, versions)
    else:
        def job(spark, source, versions: str | None = None) -> DataFrame:
            return _apply(spark, source, entity, op, versions=versions)
    job.__name__, job.__doc__ = f"{entity}_{op}", _apply.__doc__
    return job


scores_insert = _entity_job("scores", "insert")
scores_update = _entity_job("scores", "update")
scores_delete = _entity_job("scores", "delete")
courses_insert = _entity_job("courses", "insert")
courses_update = _entity_job("courses", "update")
courses_delete = _entity_job("courses", "delete")
semesters_insert = _entity_job("semesters", "insert")
semesters_update = _entity_job("semesters", "update")
semesters_delete = _entity_job("semesters", "delete")
students_insert = _entity_job("students", "insert")
students_update = _entity_job("students", "update")


def accounts_provision(spark, source, next_id: int | None = None,
                       next_student_id: int | None = None) -> DataFrame:
    """``next_id`` is the first new account's id, ``next_student_id`` the first new student's."""
    return _written(spark, "accounts_provision", users=U.accounts_provision(
        *_t(spark, source, "users", "students", "changes"), next_id, next_student_id))


def usernames_sync(spark, source) -> DataFrame:
    return _written(spark, "usernames_sync",
                    users=U.usernames_sync(*_t(spark, source, "users", "students", "changes")))


def students_delete_cascade(spark, source) -> DataFrame:
    """Table and id of all rows that stay after the feed's students deletes. The three new tables and
    the status of each delete (outcomes) are written beside them."""
    students, users, scores, changes = _t(spark, source, "students", "users", "scores", "changes")
    left = U.cascade_remove(students, users, scores, U.deleted_student_ids(changes))
    return _written(spark, "students_delete_cascade",
                    remaining=U.students_delete_cascade(students, users, scores, changes),
                    outcomes=C.apply_changes(students, changes, "students", ("delete",)).outcomes,
                    **dict(zip(("students", "users", "scores"), left)))


def apply_change_log(spark, source) -> DataFrame:
    """Outcomes of the whole feed; the new tables, and unusable changes with their reason
    (quarantine), are written under the checkpoint folder."""
    return apply_change_log_tables(spark, source)[0]


def apply_change_log_tables(spark, source, write: bool = True):
    st, us, se, co, sc, ch = _t(spark, source, "students", "users", "semesters", "courses",
                                "scores", "changes")
    res = L.apply_change_log(st, us, se, co, sc, ch)
    tables = res.tables
    if write:
        base = work_folder(spark, "change-log")
        tables = {}
        for name, df in res.tables.items():
            io.write_table(df, f"{base}/{name}")
            tables[name] = spark.read.parquet(f"{base}/{name}")
        io.write_table(res.outcomes, f"{base}/outcomes")
        io.write_table(res.rejected, f"{base}/quarantine")
        return spark.read.parquet(f"{base}/outcomes"), tables
    return res.outcomes, tables


def _apply_all(spark, source) -> L.ChangeLogResult:
    return L.apply_change_log(*_t(spark, source, "students", "users", "semesters", "courses", "scores", "changes"))


def rejected_changes(spark, source) -> DataFrame:
    """Changes to correct and send again; written with their status and reason."""
    return _written(spark, "rejected_changes",
                    changes=H.rejected_changes(_t(spark, source, "changes"), _apply_all(spark, source)))


def records_delta(spark, source) -> DataFrame:
    """What the whole feed changed in each table. The new rows of inserts and updates (``<table>_rows``)
    and the ids of deleted rows (``<table>_deleted``) are written beside the report."""
    tables, parts, report = _apply_all(spark, source).tables, {}, None
    for name in RECORD_TABLES:
        delta = materialize(H.table_delta(_t(spark, source, name), tables[name]))
        deleted = F.col("action") == "delete"
        parts[f"{name}_rows"] = delta.where(~deleted).select(tables[name].columns)
        parts[f"{name}_deleted"] = delta.where(deleted).select("id")
        rows = delta.select(F.lit(name).alias("table_name"), "id", "action", "changed_columns")
        report = rows if report is None else report.unionByName(rows)
    return _written(spark, "records_delta", report=report, **parts)


def score_history(spark, source) -> DataFrame:
    return H.score_history(_t(spark, source, "scores"), _apply_all(spark, source))


def accounts_reconcile(spark, source) -> DataFrame:
    """Accounts to mend; the new users table is written beside the report."""
    report, users = U.accounts_reconcile(*_t(spark, source, "users", "students"))
    return _written(spark, "accounts_reconcile", report=report, users=users)


def score_write_notifications(spark, source) -> DataFrame:
    outbox, scores = L.score_write_notifications(*_t(spark, source, "changes", "scores", "users",
                                                     "students"))
    return _written(spark, "score_write_notifications", outbox=outbox, scores=scores)


def student_admission(spark, source) -> DataFrame:
    report, students, users = L.student_admission(*_t(spark, source, "changes", "students", "users"))
    return _written(spark, "student_admission", report=report, students=students, users=users)


def student_profile_update(spark, source) -> DataFrame:
    report, students, users = L.student_profile_update(*_t(spark, source, "changes", "students", "users"))
    return _written(spark, "student_profile_update", report=report, students=students, users=users)


def student_withdrawal(spark, source) -> DataFrame:
    report, tables = L.student_withdrawal(*_t(spark, source, "changes", "students", "users", "scores"))
    return _written(spark, "student_withdrawal", report=report, **tables).orderBy("seq")


def notify_score_added(spark, source) -> DataFrame:
    return _written(spark, "notify_score_added",
                    outbox=N.notify_score_added(*_t(spark, source, "changes", "users", "students")))


def notify_score_updated(spark, source) -> DataFrame:
    return _written(spark, "notify_score_updated",
                    outbox=N.notify_score_updated(*_t(spark, source, "changes", "users", "scores")))


# Access log

def login_outcomes(spark, source) -> DataFrame:
    return A.login_outcomes(*_t(spark, source, "logins", "users"))


def session_claims(spark, source) -> DataFrame:
    return A.sessions_from(*_t(spark, source, "logins", "users"))


def access_tables(spark, source, name: str | None = None) -> DataFrame:
    """Store sessions and request decisions under ``name`` (by default a new one) in the session catalog and
    return the decisions. Reports that are given this name as ``audit`` read them and derive nothing again."""
    name = name or f"access_{uuid.uuid4().hex}"
    T.store_access_tables(*_t(spark, source, "requests", "logins", "users"), name)
    return T.read_access_tables(spark, name)[0].drop("part")


def _decisions(spark, source, audit: str | None = None) -> DataFrame:
    if audit:
        return T.read_access_tables(spark, audit)[0]
    rq, lg, us = _t(spark, source, "requests", "logins", "users")
    return A.decide_requests(rq, A.sessions_from(lg, us))


def request_authentication(spark, source) -> DataFrame:
    rq, lg, us = _t(spark, source, "requests", "logins", "users")
    return A.request_authentication(rq, A.sessions_from(lg, us))


def request_authorization(spark, source) -> DataFrame:
    rq, lg, us = _t(spark, source, "requests", "logins", "users")
    return A.request_authorization(rq, A.sessions_from(lg, us))


def access_log_audit(spark, source) -> DataFrame:
    """Writes login outcomes, sessions and request decisions, each from the one before it."""
    rq, lg, us = _t(spark, source, "requests", "logins", "users")
    outcomes = _written(spark, "access-audit", outcomes=A.login_outcomes(lg, us))
    sessions = _written(spark, "access-audit", sessions=A.session_claims(outcomes))
    return _written(spark, "access-audit", decisions=A.request_authorization(rq, sessions))


def failed_logins_daily(spark, source) -> DataFrame:
    return A.failed_logins_daily(A.login_outcomes(*_t(spark, source, "logins", "users")))


def request_status_hourly(spark, source, audit: str | None = None) -> DataFrame:
    return A.request_status_hourly(_decisions(spark, source, audit))


def expired_credential_replays(spark, source, audit: str | None = None) -> DataFrame:
    if audit:
        return A.expired_credential_replays(*T.read_access_tables(spark, audit))
    rq, lg, us = _t(spark, source, "requests", "logins", "users")
    return A.expired_credential_replays(rq, A.sessions_from(lg, us))


def fail_open_writes(spark, source, audit: str | None = None) -> DataFrame:
    return A.fail_open_writes(_decisions(spark, source, audit))


def session_activity(spark, source, audit: str | None = None) -> DataFrame:
    if audit:
        return A.session_activity(*T.read_access_tables(spark, audit))
    rq, lg, us = _t(spark, source, "requests", "logins", "users")
    sessions = materialize(A.sessions_from(lg, us))
    hot = A.hot_credentials(rq)
    return A.session_activity(A.decide_requests(rq, sessions, hot), sessions, hot)


def grades_reads_served(spark, source, audit: str | None = None) -> DataFrame:
    return A.grades_reads_served(_decisions(spark, source, audit), _t(spark, source, "scores"))


def marks_exposure(spark, source, audit: str | None = None) -> DataFrame:
    return A.marks_exposure(_decisions(spark, source, audit), *_t(spark, source, "students", "scores"))


def guessed_logins(spark, source) -> DataFrame:
    rq, lg, us = _t(spark, source, "requests", "logins", "users")
    outcomes = materialize(A.login_outcomes(lg, us))
    return A.guessed_logins(outcomes, A.decide_requests(rq, A.session_claims(outcomes)))


def removed_account_access(spark, source) -> DataFrame:
    rq, lg, us, ch = _t(spark, source, "requests", "logins", "users", "changes")
    sessions = materialize(A.sessions_from(lg, us))
    return A.removed_account_access(us, ch, sessions, A.decide_requests(rq, sessions))


def active_principals_daily_approx(spark, source, audit: str | None = None) -> DataFrame:
    return A.active_principals_daily_approx(_decisions(spark, source, audit))


def role_census(spark, source) -> DataFrame:
    return A.role_census(_t(spark, source, "users"))


# Marks

def import_mark_sheet(spark, source, sheet: DataFrame) -> DataFrame:
    """What became of each line of the sheet. The new scores table and the rejected lines with their
    reason are written beside the report."""
    done = M.import_mark_sheet(sheet, *_t(spark, source, "scores", "students", "semesters"))
    return _written(spark, "mark-sheet", lines=done.lines, scores=done.scores, rejected=done.rejected)


def subject_names_unify(spark, source) -> DataFrame:
    """Each subject name and its unified spelling; the scores table with unified names is written beside it."""
    report, scores = M.unify_subject_names(_t(spark, source, "scores"))
    return _written(spark, "subject-names", names=report, scores=scores)


def semester_standing(spark, source) -> DataFrame:
    return M.semester_standing(*_t(spark, source, "scores", "students", "semesters"))


# Data quality

def dangling_references(spark, source) -> DataFrame:
    names = ("students", "users", "semesters", "courses", "scores")
    return Q.dangling_references(dict(zip(names, _t(spark, source, *names))))


def duplicate_usernames(spark, source) -> DataFrame:
    return Q.duplicate_usernames(_t(spark, source, "users"))


def duplicate_student_codes(spark, source) -> DataFrame:
    return Q.duplicate_student_codes(_t(spark, source, "students"))


def duplicate_score_entries(spark, source) -> DataFrame:
    return Q.duplicate_score_entries(_t(spark, source, "scores"))


def students_unreachable(spark, source) -> DataFrame:
    return Q.students_unreachable(*_t(spark, source, "students", "users"))


def feed_lateness(spark, source) -> DataFrame:
    return Q.feed_lateness(*_t(spark, source, "changes", "logins", "requests"))


def change_feed_errors_daily(spark, source) -> DataFrame:
    return Q.change_feed_errors_daily(C.ingest_changes(_t(spark, source, "changes")))


def marks_out_of_range(spark, source) -> DataFrame:
    return Q.marks_out_of_range(_t(spark, source, "scores"))


def score_distribution_by_subject(spark, source) -> DataFrame:
    return Q.score_distribution_by_subject(_t(spark, source, "scores"))
