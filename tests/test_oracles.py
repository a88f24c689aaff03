"""Jobs against their expected-result SQL in DuckDB, over the odd tables (NULLs, repeats,
repeated keys)."""

from __future__ import annotations

import math

import duckdb
import pytest

from registrar.operators import access as access_sql
from registrar.operators import accounts as accounts_sql
from registrar.operators import marks as marks_sql
from registrar.operators import quality as quality_sql
from registrar.operators import reads as reads_sql
from registrar.plans import jobs

TABLES = ["students", "users", "semesters", "courses", "scores", "changes", "logins",
          "requests"]

CASES = [
    (jobs.students_all, reads_sql.STUDENTS_ALL_SQL),
    (jobs.course_roster_by_semester, reads_sql.COURSE_ROSTER_BY_SEMESTER_SQL),
    (jobs.accounts_reconcile, accounts_sql.ACCOUNTS_RECONCILE_SQL),
    (jobs.guessed_logins, access_sql.GUESSED_LOGINS_SQL),
    (jobs.removed_account_access, access_sql.REMOVED_ACCOUNT_ACCESS_SQL),
    (jobs.semester_standing, marks_sql.SEMESTER_STANDING_SQL),
    (jobs.marks_exposure, access_sql.MARKS_EXPOSURE_SQL),
    (jobs.student_contacts, reads_sql.STUDENT_CONTACTS_SQL),
    (jobs.first_account_per_student, reads_sql.FIRST_ACCOUNT_PER_STUDENT_SQL),
    (jobs.semesters_latest_first, reads_sql.SEMESTERS_LATEST_FIRST_SQL),
    (jobs.students_delete_cascade, accounts_sql.STUDENTS_DELETE_CASCADE_SQL),
    (jobs.login_outcomes, access_sql.LOGIN_OUTCOMES_SQL),
    (jobs.session_claims, access_sql.SESSION_CLAIMS_SQL),
    (jobs.request_authentication, access_sql.REQUEST_AUTHENTICATION_SQL),
    (jobs.access_log_audit, access_sql.REQUEST_AUTHORIZATION_SQL),
    (jobs.failed_logins_daily, access_sql.FAILED_LOGINS_DAILY_SQL),
    (jobs.request_status_hourly, access_sql.REQUEST_STATUS_HOURLY_SQL),
    (jobs.expired_credential_replays, access_sql.EXPIRED_CREDENTIAL_REPLAYS_SQL),
    (jobs.fail_open_writes, access_sql.FAIL_OPEN_WRITES_SQL),
    (jobs.session_activity, access_sql.SESSION_ACTIVITY_SQL),
    (jobs.grades_reads_served, access_sql.GRADES_READS_SERVED_SQL),
    (jobs.role_census, access_sql.ROLE_CENSUS_SQL),
    (jobs.dangling_references, quality_sql.DANGLING_REFERENCES_SQL),
    (jobs.duplicate_usernames, quality_sql.DUPLICATE_USERNAMES_SQL),
    (jobs.duplicate_student_codes, quality_sql.DUPLICATE_STUDENT_CODES_SQL),
    (jobs.duplicate_score_entries, quality_sql.DUPLICATE_SCORE_ENTRIES_SQL),
    (jobs.students_unreachable, quality_sql.STUDENTS_UNREACHABLE_SQL),
    (jobs.feed_lateness, quality_sql.FEED_LATENESS_SQL),
    (jobs.marks_out_of_range, quality_sql.MARKS_OUT_OF_RANGE_SQL),
]


def _canon(rows):
    def norm(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else round(v, 9)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/odd/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_expected_sql(spark, data_dir, duck, job, sql):
    df = job(spark, f"{data_dir}/odd")
    res = duck.execute(sql)
    assert [d[0] for d in res.description] == df.columns
    assert _canon(res.fetchall()) == _canon([tuple(r) for r in df.collect()])


def test_approximate_distinct_accounts_within_five_percent(spark, data_dir, duck):
    got = {r.day: r.approx_users for r in
           jobs.active_principals_daily_approx(spark, f"{data_dir}/odd").collect()}
    exact = dict(duck.execute(access_sql.ACCESS_STEPS_SQL + """
        SELECT CAST(ts AS DATE), count(DISTINCT user_id) FROM decisions WHERE status = 200
        GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_change_feed_errors_daily_matches_one_at_a_time_parse(spark, data_dir):
    from collections import Counter

    from sequential import parse

    src = f"{data_dir}/odd"
    got = {(r.day, r.entity, r.op): r.changes for r in
           jobs.change_feed_errors_daily(spark, src).groupBy("day", "entity", "op")
           .sum("changes").withColumnRenamed("sum(changes)", "changes").collect()}
    feed = {r.seq: r for r in spark.read.parquet(f"{src}/changes.parquet").collect()}
    want = Counter((r.ts.date(), r.entity, r.op) for r in feed.values()
                   if not parse(r.entity, r.op, r.body)[0])
    assert got == dict(want)


def test_score_quartiles_close_to_exact(spark, data_dir, duck):
    got = {(r.subject_name, r.semester_id): r for r in
           jobs.score_distribution_by_subject(spark, f"{data_dir}/odd").collect()}
    exact = duck.execute("""
        SELECT subject_name, semester_id,
               count(*) FILTER (WHERE score BETWEEN 0 AND 10) AS marks,
               quantile_disc(score, [0.25, 0.5, 0.75])
                 FILTER (WHERE score BETWEEN 0 AND 10) AS q,
               count(*) FILTER (WHERE score IS NULL OR score < 0 OR score > 10) AS invalid,
               list(score ORDER BY score) FILTER (WHERE score BETWEEN 0 AND 10) AS vals
        FROM scores WHERE subject_name IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for subject, semester, marks, q, invalid, vals in exact:
        r = got[(subject, semester)]
        assert (r.marks, r.invalid) == (marks, invalid)
        if not marks:
            assert r.median is None
            continue
        # Each approximate quartile must be a mark whose rank is near the exact rank.
        for value, frac in ((r.p25, 0.25), (r.median, 0.5), (r.p75, 0.75)):
            lo = vals[max(0, int(frac * marks) - 1 - marks // 100)]
            hi = vals[min(marks - 1, int(frac * marks) + 1 + marks // 100)]
            assert lo <= value <= hi
