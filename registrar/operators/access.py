"""Access-log audit: login attempts to sessions, and API requests to access decisions.

These jobs classify logged traffic after the fact; they do not authenticate anyone.

* A login matches the lowest-id account with exactly the typed username: 404 when there
  is none, 401 when the password did not match (or is unknown), else 200.
* A successful login opens a session (id = the attempt id) whose claims (account id,
  role, student id) are frozen at login and last exactly 24 hours.
* A request's credential is the second space-separated word of its Authorization header.
  401 without a header; 403 when the credential is not a whole number, names no session,
  or the request falls outside the session's lifetime; else 200 with the claims.
* The route rules then decide: reads are open to every session; writes need the exact
  role ``admin``, except score writes (POST, PUT), which every role but the exact role
  ``student`` may make. Unknown methods or resources are 404 whatever the header.

Feeds may deliver a row twice; every job counts each attempt or request once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.columns import is_exactly, whole_number
from registrar.operators.common import broadcast_if_small, hot_keys, lookup_join, materialize, once_per_key

METHODS = ("GET", "POST", "PUT", "DELETE")
RESOURCES = ("students", "grades", "courses", "semesters")
SESSION_LIFETIME = "INTERVAL 24 HOURS"
# ts cut to its hour; date_trunc would pass through the session's time zone
HOUR_OF_TS = "cast(to_date(ts) AS timestamp_ntz) + make_dt_interval(0, hour(ts))"

LOGIN_COLUMNS = ["attempt_id", "ts", "username", "status", "user_id", "role", "student_id"]
SESSION_COLUMNS = ["session_id", "user_id", "role", "student_id", "issued_at", "expires_at"]
REQUEST_COLUMNS = ["request_id", "ts", "method", "resource", "status", "user_id", "role",
                   "student_id"]


def first_account_per_username(users: DataFrame) -> DataFrame:
    """(username, user_id, role, student_id) of the lowest-id account per exact username.
    An aggregate with map-side partial aggregation, so a repeated username is cheap."""
    pick = F.min_by(F.struct(F.col("id").alias("user_id"), "role", "student_id"), F.col("id"))
    return (users.where(F.col("username").isNotNull())
            .groupBy(F.col("username").alias("_account_name")).agg(pick.alias("_a")))


def login_outcomes(logins: DataFrame, users: DataFrame) -> DataFrame:
    """One row per distinct attempt: status 404, 401 or 200, and the account on 200."""
    lg = once_per_key(logins, "attempt_id")
    accounts = first_account_per_username(users)
    hot = {} if logins.isStreaming else hot_keys(logins, "username")
    j = lookup_join(lg, accounts, "username", "_account_name", "left", hot)
    status = (F.when(F.col("_a").isNull(), F.lit(404))
               .when(~F.coalesce(F.col("password_ok"), F.lit(False)), F.lit(401))
               .otherwise(F.lit(200)))
    ok = status == 200
    return j.select("attempt_id", "ts", "username", status.cast("int").alias("status"),
                    F.when(ok, F.col("_a.user_id")).alias("user_id"),
                    F.when(ok, F.col("_a.role")).alias("role"),
                    F.when(ok, F.col("_a.student_id")).alias("student_id"))


def session_claims(outcomes: DataFrame) -> DataFrame:
    """One session per successful login, valid for exactly 24 hours from the attempt."""
    return (outcomes.where(F.col("status") == 200)
            .select(F.col("attempt_id").alias("session_id"), "user_id", "role", "student_id",
                    F.col("ts").alias("issued_at"),
                    (F.col("ts") + F.expr(SESSION_LIFETIME)).alias("expires_at")))


def credential(auth_header) -> Column:
    """The session id a header cites: its second single-space-separated word read as a
    base-10 whole number; NULL when there is no such word or it is not a number."""
    h = F.col(auth_header) if isinstance(auth_header, str) else auth_header
    return whole_number(F.get(F.split(h, " ", -1), 1))


def _route_status(auth_status: Column) -> Column:
    method, resource, role = F.col("method"), F.col("resource"), F.col("role")
    known = method.isin(list(METHODS)) & resource.isin(list(RESOURCES))
    score_write = (resource == "grades") & method.isin("POST", "PUT")
    return (F.when(~known, F.lit(404))
             .when(auth_status != 200, auth_status)
             .when(method == "GET", F.lit(200))
             .when(score_write, F.when(is_exactly(role, "student"), 403).otherwise(200))
             .when(is_exactly(role, "admin"), F.lit(200))
             .otherwise(F.lit(403)))


def hot_credentials(requests: DataFrame) -> dict:
    """The credentials cited most often (sampled from the raw feed)."""
    return {} if requests.isStreaming else hot_keys(requests, credential("auth_header"))


def decide_requests(requests: DataFrame, sessions: DataFrame,
                    hot: dict | None = None) -> DataFrame:
    """Every distinct request with its credential, authentication status, final status and
    claims: request_id, ts, method, resource, query, credential, auth_status, status,
    user_id, role, student_id.

    One join looks up the sessions. Requests without a numeric credential, and those of very
    frequent credentials (such as one replayed by a stale client), are dealt over many tasks
    (``lookup_join``).
    """
    rq = once_per_key(requests, "request_id").withColumn("credential", credential("auth_header"))
    s = sessions.select(F.col("session_id").alias("_sid"), F.col("user_id").alias("_uid"),
                        F.col("role").alias("_role"), F.col("student_id").alias("_stid"),
                        "issued_at", "expires_at")
    hot = hot_credentials(requests) if hot is None else hot
    j = lookup_join(rq, s, "credential", "_sid", "left", hot)
    header = F.col("auth_header")
    inside = ((F.col("ts") >= F.col("issued_at")) & (F.col("ts") < F.col("expires_at")))
    auth = (F.when(header.isNull() | (header == ""), F.lit(401))
             .when(F.col("_sid").isNull() | ~F.coalesce(inside, F.lit(False)), F.lit(403))
             .otherwise(F.lit(200))).cast("int")
    ok = auth == 200
    out = j.select("request_id", "ts", "method", "resource", "query", "credential",
                   auth.alias("auth_status"),
                   F.when(ok, F.col("_uid")).alias("user_id"),
                   F.when(ok, F.col("_role")).alias("role"),
                   F.when(ok, F.col("_stid")).alias("student_id"))
    return out.withColumn("status", _route_status(F.col("auth_status")).cast("int"))


def request_authentication(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    d = decide_requests(requests, sessions)
    return d.select("request_id", "ts", "method", "resource",
                    F.col("auth_status").alias("status"), "user_id", "role", "student_id")


def request_authorization(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    return decide_requests(requests, sessions).select(REQUEST_COLUMNS)


def sessions_from(logins: DataFrame, users: DataFrame) -> DataFrame:
    return session_claims(login_outcomes(logins, users))


def access_log_audit(requests: DataFrame, logins: DataFrame, users: DataFrame) -> DataFrame:
    """Final decision for every distinct request, from the raw feeds and accounts."""
    return request_authorization(requests, sessions_from(logins, users))


# Reports over the decisions.

def failed_logins_daily(outcomes: DataFrame) -> DataFrame:
    """Per typed username and day with a failure: wrong passwords, unknown-user attempts
    and successes. Partial aggregation keeps a hot username cheap."""
    st = F.col("status")
    agg = (outcomes.groupBy("username", F.to_date("ts").alias("day"))
           .agg(F.count(F.when(st == 401, 1)).alias("wrong_password"),
                F.count(F.when(st == 404, 1)).alias("unknown_user"),
                F.count(F.when(st == 200, 1)).alias("succeeded")))
    return agg.where((F.col("wrong_password") + F.col("unknown_user")) > 0)


def request_status_hourly(decisions: DataFrame) -> DataFrame:
    """Requests per hour, resource, method and final status."""
    return (decisions.groupBy(F.expr(HOUR_OF_TS).alias("hour"), "resource", "method", "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def cited_sessions(cited: DataFrame, sessions: DataFrame, hot: dict | None = None) -> DataFrame:
    """Each row of ``cited`` with the session that its credential names, if there is one.

    Tables stored with a ``part`` (see ``registrar.plans.access_tables``) are joined in place."""
    if "part" in cited.columns and "part" in sessions.columns:
        s = sessions.withColumnRenamed("part", "_part")
        return cited.join(s, (F.col("credential") == F.col("session_id")) & (F.col("part") == F.col("_part")))
    return lookup_join(cited, sessions, "credential", "session_id", "inner", hot)


def _with_part(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, *[c for c in df.columns if c == "part"])


def expired_credential_replays(requests: DataFrame, sessions: DataFrame,
                               hot: dict | None = None) -> DataFrame:
    """Sessions whose credential keeps arriving at or after its expiry. ``requests`` is the raw feed
    or decided requests."""
    if "credential" in requests.columns:
        cited = requests
    else:
        hot = hot_credentials(requests) if hot is None else hot
        cited = once_per_key(requests, "request_id").withColumn("credential", credential("auth_header"))
    cited = _with_part(cited.where(F.col("credential").isNotNull()), "credential", "ts")
    replays = (cited_sessions(cited, _with_part(sessions, "session_id", "user_id", "expires_at"), hot)
               .where(F.col("ts") >= F.col("expires_at")))
    return (replays.groupBy("session_id", "user_id")
            .agg(F.count(F.lit(1)).alias("replays"), F.min("ts").alias("first_replay"),
                 F.max("ts").alias("last_replay")))


def fail_open_writes(decisions: DataFrame) -> DataFrame:
    """Allowed score writes whose role is neither exactly 'student' nor exactly 'admin'."""
    role = F.col("role")
    return (decisions.where((F.col("resource") == "grades") & F.col("method").isin("POST", "PUT")
                            & (F.col("status") == 200) & ~is_exactly(role, "student")
                            & ~is_exactly(role, "admin"))
            .select("request_id", "ts", "method", "user_id", "role"))


def session_activity(decisions: DataFrame, sessions: DataFrame,
                     hot: dict | None = None) -> DataFrame:
    """Per cited session: requests citing it, how many were allowed, first and last use."""
    cited = _with_part(decisions.where(F.col("credential").isNotNull()), "credential", "status", "ts")
    return (cited_sessions(cited, _with_part(sessions, "session_id", "user_id"), hot)
            .groupBy("session_id", "user_id")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("status") == 200, 1)).alias("allowed"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def guessed_logins(outcomes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Successful logins right after wrong passwords on the same username: how many failures came
    directly before, when the first of them was, and the allowed reads and writes of the session.

    A failure belongs to the next success, so both share the number of successes before them.
    That number is counted within each hour and carried over the hours of a username: a username
    with very many attempts is not ordered in one task.
    """
    tried = outcomes.where(F.col("status").isin(200, 401)).withColumn("_hour", F.expr(HOUR_OF_TS))
    won, lost = F.col("status") == 200, F.col("status") == 401
    in_hour = (Window.partitionBy("username", "_hour").orderBy("ts", "attempt_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    hours_before = (Window.partitionBy("username").orderBy("_hour")
                    .rowsBetween(Window.unboundedPreceding, -1))
    carried = (tried.groupBy("username", "_hour").agg(F.count(F.when(won, 1)).alias("_won"))
               .select("username", "_hour", F.sum("_won").over(hours_before).alias("_carried")))
    runs = (tried.withColumn("_run", F.count(F.when(won, 1)).over(in_hour))
            .join(carried, ["username", "_hour"])
            .groupBy("username", (F.col("_run") + F.coalesce("_carried", F.lit(0))).alias("_run"))
            .agg(F.max(F.when(won, F.col("attempt_id"))).alias("session_id"), F.max("user_id").alias("user_id"),
                 F.max(F.when(won, F.col("ts"))).alias("login_ts"), F.count(F.when(lost, 1)).alias("failures"),
                 F.min(F.when(lost, F.col("ts"))).alias("first_failure"))
            .where(F.col("session_id").isNotNull() & (F.col("failures") > 0)))
    read = F.col("method") == "GET"
    used = (decisions.where(F.col("status") == 200).groupBy(F.col("credential").alias("session_id"))
            .agg(F.count(F.when(read, 1)).alias("reads"), F.count(F.when(~read, 1)).alias("writes")))
    return (runs.join(used, "session_id", "left")
            .select("session_id", "user_id", "username", "login_ts", "failures", "first_failure",
                    F.coalesce("reads", F.lit(0)).cast("bigint").alias("reads"),
                    F.coalesce("writes", F.lit(0)).cast("bigint").alias("writes")))


def removed_account_access(users: DataFrame, changes: DataFrame, sessions: DataFrame,
                           decisions: DataFrame) -> DataFrame:
    """Accounts whose student was deleted: how many of their sessions outlived them, until when, and the
    allowed reads and writes made with those sessions afterwards."""
    deletes = changes.where((F.col("entity") == "students") & (F.col("op") == "delete"))
    first = (deletes.groupBy(F.col("target_id").alias("_target"))
             .agg(F.min_by(F.struct("seq", "ts"), "seq").alias("_first")))
    removed = materialize(users.join(first, users["student_id"] == F.col("_target")).select(
        F.col("id").alias("user_id"), "student_id", F.col("_first.seq").alias("removed_seq"),
        F.col("_first.ts").alias("removed_at")))
    gone = removed.select(F.col("user_id").alias("_user"), "removed_at")
    left_open = materialize(
        lookup_join(sessions.select("session_id", "user_id", "issued_at", "expires_at"), gone, "user_id", "_user",
                    "inner", hot_keys(sessions, "user_id"))
        .where((F.col("issued_at") < F.col("removed_at")) & (F.col("expires_at") > F.col("removed_at")))
        .select("session_id", F.col("_user").alias("user_id"), "removed_at", "expires_at"))
    spans = left_open.groupBy("user_id").agg(F.count(F.lit(1)).alias("open_sessions"),
                                             F.max("expires_at").alias("open_until"))
    allowed = decisions.where(F.col("status") == 200).select("credential", "method", "ts")
    read = F.col("method") == "GET"
    # few sessions are left open, so most requests are dropped before anything is moved
    used = (allowed.join(broadcast_if_small(left_open), F.col("credential") == F.col("session_id"))
            .where(F.col("ts") >= F.col("removed_at")).groupBy("user_id")
            .agg(F.count(F.when(read, 1)).alias("reads"), F.count(F.when(~read, 1)).alias("writes"),
                 F.max("ts").alias("last_used")))

    def count(name):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    return (removed.join(spans, "user_id", "left").join(used, "user_id", "left")
            .select("user_id", "student_id", "removed_seq", "removed_at", count("open_sessions"), "open_until",
                    count("reads"), count("writes"), "last_used"))


def active_principals_daily_approx(decisions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts with allowed requests per day (HyperLogLog++ with
    relative standard deviation ``rsd``; mergeable partial sketches, no per-user shuffle)."""
    return (decisions.where(F.col("status") == 200)
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def role_census(users: DataFrame) -> DataFrame:
    """Accounts per raw role text and how the access rules treat that text."""
    role = F.col("role")
    treated = (F.when(is_exactly(role, "student"), F.lit("student"))
                .when(is_exactly(role, "admin"), F.lit("admin")).otherwise(F.lit("other")))
    return (users.groupBy("role").agg(F.count(F.lit(1)).alias("accounts"))
            .withColumn("treated_as", treated))


def _query_param(query: Column, key: str) -> Column:
    """Value of the first ``key=value`` piece of a raw query string ('' when the piece
    has no '='); NULL when no piece has that key or the query is NULL."""
    pieces = F.split(query, "&", -1)
    hit = F.get(F.filter(pieces, lambda p: F.substring_index(p, "=", 1) == F.lit(key)), 0)
    pos = F.instr(hit, "=")
    return F.when(pos == 0, F.lit("")).otherwise(hit.substr(pos + 1, F.length(hit)))


def _tally_key(student_id: Column, semester_id: Column) -> Column:
    """The ids as one text; NULL leaves its side of the slash empty."""
    left, right = (F.coalesce(c.cast("string"), F.lit("")) for c in (student_id, semester_id))
    return F.concat(left, F.lit("/"), right)


def _grade_reads(decisions: DataFrame) -> DataFrame:
    """Every allowed GET on grades with ``_filter``, the filter it applied: the text
    "student/semester", with nothing for a column that is not filtered, or NULL when the
    read matches no rows."""
    reads = decisions.where((F.col("method") == "GET") & (F.col("resource") == "grades")
                            & (F.col("status") == 200))
    sid_text = _query_param(F.col("query"), "studentId")
    sem_text = _query_param(F.col("query"), "semesterId")

    def key(text):
        active = text.isNotNull() & (text != "")
        return active, F.when(active, whole_number(text))

    sid_on, sid_v = key(sid_text)
    sem_on, sem_v = key(sem_text)
    student = is_exactly(F.col("role"), "student")
    k_student = F.when(student, F.col("student_id")).otherwise(sid_v)
    k_semester = F.when(student, F.lit(None).cast("bigint")).otherwise(sem_v)
    # A read matches nothing when a student has no student id or a filter is not a number.
    empty = F.when(student, F.col("student_id").isNull()).otherwise(
        (sid_on & sid_v.isNull()) | (sem_on & sem_v.isNull()))
    return reads.select("request_id", "ts", "role",
                        F.when(~empty, _tally_key(k_student, k_semester)).alias("_filter"))


def marks_exposure(decisions: DataFrame, students: DataFrame, scores: DataFrame) -> DataFrame:
    """Per student: how many allowed grade reads showed at least one of the student's marks, to
    the student (``own_reads``) and to other callers, with the latest of the others.

    Reads are counted per filter first. Each student is then looked up under every filter that
    shows the student: the own id, each semester with marks, and both. Reads without a filter
    show all students with marks, so their one total is added to each.
    """
    own = is_exactly("role", "student")
    reads = materialize(_grade_reads(decisions).where(F.col("_filter").isNotNull()).groupBy("_filter")
                        .agg(F.count(F.when(own, 1)).alias("own"), F.count(F.when(~own, 1)).alias("other"),
                             F.max(F.when(~own, F.col("ts"))).alias("last")))
    marks = materialize(scores.where(F.col("student_id").isNotNull()).select("student_id", "semester_id").distinct())
    marked = marks.select("student_id").distinct()
    student, semester, none = F.col("student_id"), F.col("semester_id"), F.lit(None)
    filters = (marks.where(semester.isNotNull())
               .select("student_id", F.explode(F.array(_tally_key(student, semester), _tally_key(none, semester)))
                       .alias("_key"))
               .unionByName(marked.select("student_id", _tally_key(student, none).alias("_key"))))
    shown = (lookup_join(filters, reads, "_key", "_filter", "inner", hot_keys(filters, "_key"))
             .select("student_id", "own", "other", "last"))
    unfiltered = reads.where(F.col("_filter") == _tally_key(none, none)).first()
    if unfiltered:
        latest = F.lit(str(unfiltered["last"])).cast("timestamp_ntz")
        shown = shown.unionByName(marked.select("student_id", F.lit(0).alias("own"),
                                                F.lit(unfiltered["other"]).alias("other"), latest.alias("last")))
    counts = shown.groupBy("student_id").agg(F.sum("own").alias("own"), F.sum("other").alias("other"),
                                             F.max("last").alias("last_other_read"))
    return (students.select(F.col("id").alias("student_id")).join(counts, "student_id", "left")
            .select("student_id", F.coalesce("own", F.lit(0)).cast("bigint").alias("own_reads"),
                    F.coalesce("other", F.lit(0)).cast("bigint").alias("other_reads"), "last_other_read"))


def grades_reads_served(decisions: DataFrame, scores: DataFrame) -> DataFrame:
    """For each allowed GET on grades: how many score rows that read returned.

    Counts come from pre-aggregated score tallies (per student and semester, per student,
    per semester and in total), looked up by the filter the read applied; no per-request
    scan of scores. The reads are stored first, so that very frequent ones, such as those
    without any filter, can be found and dealt over many tasks.
    """
    r = materialize(_grade_reads(decisions).drop("ts"))

    # One pass over scores: the (student, semester) tallies, kept for the three rollups.
    pair = materialize(scores.groupBy("student_id", "semester_id").agg(F.count(F.lit(1)).alias("n")))
    by_student, by_semester = F.col("student_id").isNotNull(), F.col("semester_id").isNotNull()
    student_id, semester_id, none = F.col("student_id"), F.col("semester_id"), F.lit(None)
    tallies = (pair.where(by_student & by_semester).select(_tally_key(student_id, semester_id).alias("_key"), "n")
               .unionByName(pair.where(by_student).groupBy(_tally_key(student_id, none).alias("_key"))
                            .agg(F.sum("n").alias("n")))
               .unionByName(pair.where(by_semester).groupBy(_tally_key(none, semester_id).alias("_key"))
                            .agg(F.sum("n").alias("n")))
               .unionByName(pair.agg(F.sum("n").alias("n")).select(_tally_key(none, none).alias("_key"), "n")))
    return (lookup_join(r, tallies, "_filter", "_key", "left", hot_keys(r, "_filter"))
            .select("request_id", "role", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_returned")))


ROLE_CENSUS_SQL = """
SELECT role, count(*) AS accounts,
       CASE WHEN role = 'student' THEN 'student' WHEN role = 'admin' THEN 'admin'
            ELSE 'other' END AS treated_as
FROM users GROUP BY role
"""

# Expected-result SQL (DuckDB) for the access jobs, over views named after the feeds and tables.
# The shared steps are common table expressions; each job adds its final SELECT.
ACCESS_STEPS_SQL = """
WITH lg AS (SELECT DISTINCT * FROM logins),
first_account AS (
  SELECT username AS account_name, id AS user_id, role, student_id FROM (
    SELECT *, row_number() OVER (PARTITION BY username ORDER BY id) AS rn
    FROM users WHERE username IS NOT NULL) WHERE rn = 1),
login_outcomes AS (
  SELECT l.attempt_id, l.ts, l.username,
         CASE WHEN a.account_name IS NULL THEN 404
              WHEN coalesce(l.password_ok, false) = false THEN 401 ELSE 200 END AS status,
         a.user_id AS a_user_id, a.role AS a_role, a.student_id AS a_student_id
  FROM lg l LEFT JOIN first_account a ON l.username = a.account_name),
sessions AS (
  SELECT attempt_id AS session_id, a_user_id AS user_id, a_role AS role,
         a_student_id AS student_id, ts AS issued_at, ts + INTERVAL 24 HOUR AS expires_at
  FROM login_outcomes WHERE status = 200),
rq AS (
  SELECT *, CASE WHEN regexp_full_match(string_split(auth_header, ' ')[2], '[+-]?[0-9]+')
                 THEN TRY_CAST(string_split(auth_header, ' ')[2] AS BIGINT) END AS credential
  FROM (SELECT DISTINCT * FROM requests)),
authenticated AS (
  SELECT r.request_id, r.ts, r.method, r.resource, r.query, r.credential,
         CASE WHEN r.auth_header IS NULL OR r.auth_header = '' THEN 401
              WHEN s.session_id IS NULL OR NOT (r.ts >= s.issued_at AND r.ts < s.expires_at)
              THEN 403 ELSE 200 END AS auth_status,
         s.user_id AS s_user_id, s.role AS s_role, s.student_id AS s_student_id
  FROM rq r LEFT JOIN sessions s ON s.session_id = r.credential),
decisions AS (
  SELECT request_id, ts, method, resource, query, credential, auth_status,
         CASE WHEN auth_status = 200 THEN s_user_id END AS user_id,
         CASE WHEN auth_status = 200 THEN s_role END AS role,
         CASE WHEN auth_status = 200 THEN s_student_id END AS student_id,
         CASE WHEN method NOT IN ('GET', 'POST', 'PUT', 'DELETE')
                   OR resource NOT IN ('students', 'grades', 'courses', 'semesters') THEN 404
              WHEN auth_status <> 200 THEN auth_status
              WHEN method = 'GET' THEN 200
              WHEN resource = 'grades' AND method IN ('POST', 'PUT')
              THEN CASE WHEN s_role IS NOT DISTINCT FROM 'student' THEN 403 ELSE 200 END
              WHEN s_role IS NOT DISTINCT FROM 'admin' THEN 200 ELSE 403 END AS status
  FROM authenticated)
"""

LOGIN_OUTCOMES_SQL = ACCESS_STEPS_SQL + """
SELECT attempt_id, ts, username, status,
       CASE WHEN status = 200 THEN a_user_id END AS user_id,
       CASE WHEN status = 200 THEN a_role END AS role,
       CASE WHEN status = 200 THEN a_student_id END AS student_id
FROM login_outcomes
"""

SESSION_CLAIMS_SQL = ACCESS_STEPS_SQL + "SELECT * FROM sessions"

REQUEST_AUTHENTICATION_SQL = ACCESS_STEPS_SQL + """
SELECT request_id, ts, method, resource, auth_status AS status, user_id, role, student_id
FROM decisions
"""

REQUEST_AUTHORIZATION_SQL = ACCESS_STEPS_SQL + """
SELECT request_id, ts, method, resource, status, user_id, role, student_id FROM decisions
"""

FAILED_LOGINS_DAILY_SQL = ACCESS_STEPS_SQL + """
SELECT username, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE status = 401) AS wrong_password,
       count(*) FILTER (WHERE status = 404) AS unknown_user,
       count(*) FILTER (WHERE status = 200) AS succeeded
FROM login_outcomes GROUP BY username, CAST(ts AS DATE)
HAVING count(*) FILTER (WHERE status IN (401, 404)) > 0
"""

REQUEST_STATUS_HOURLY_SQL = ACCESS_STEPS_SQL + """
SELECT date_trunc('hour', ts) AS hour, resource, method, status, count(*) AS requests
FROM decisions GROUP BY ALL
"""

EXPIRED_CREDENTIAL_REPLAYS_SQL = ACCESS_STEPS_SQL + """
SELECT s.session_id, s.user_id, count(*) AS replays, min(r.ts) AS first_replay,
       max(r.ts) AS last_replay
FROM rq r JOIN sessions s ON r.credential = s.session_id
WHERE r.ts >= s.expires_at GROUP BY s.session_id, s.user_id
"""

FAIL_OPEN_WRITES_SQL = ACCESS_STEPS_SQL + """
SELECT request_id, ts, method, user_id, role FROM decisions
WHERE resource = 'grades' AND method IN ('POST', 'PUT') AND status = 200
  AND role IS DISTINCT FROM 'student' AND role IS DISTINCT FROM 'admin'
"""

SESSION_ACTIVITY_SQL = ACCESS_STEPS_SQL + """
SELECT s.session_id, s.user_id, count(*) AS requests,
       count(*) FILTER (WHERE d.status = 200) AS allowed, min(d.ts) AS first_ts,
       max(d.ts) AS last_ts
FROM decisions d JOIN sessions s ON d.credential = s.session_id
GROUP BY s.session_id, s.user_id
"""

GUESSED_LOGINS_SQL = ACCESS_STEPS_SQL + """,
ordered AS (
  SELECT *, lag(status) OVER w AS status_before,
         coalesce(count(*) FILTER (WHERE status = 200) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
  FROM login_outcomes WINDOW w AS (PARTITION BY username ORDER BY ts, attempt_id))
SELECT o.attempt_id AS session_id, o.a_user_id AS user_id, o.username, o.ts AS login_ts,
       (SELECT count(*) FROM ordered f WHERE f.username = o.username AND f.run = o.run AND f.status = 401) AS failures,
       (SELECT min(f.ts) FROM ordered f WHERE f.username = o.username AND f.run = o.run AND f.status = 401) AS first_failure,
       (SELECT count(*) FROM decisions d WHERE d.credential = o.attempt_id AND d.status = 200 AND d.method = 'GET') AS reads,
       (SELECT count(*) FROM decisions d WHERE d.credential = o.attempt_id AND d.status = 200 AND d.method <> 'GET') AS writes
FROM ordered o WHERE o.status = 200 AND o.status_before = 401
"""

GRADE_READ_STEPS_SQL = ACCESS_STEPS_SQL + """,
reads AS (
  SELECT request_id, ts, role, student_id,
         list_filter(string_split(query, '&'), lambda p: split_part(p, '=', 1) = 'studentId')[1] AS sp,
         list_filter(string_split(query, '&'), lambda p: split_part(p, '=', 1) = 'semesterId')[1] AS mp
  FROM decisions WHERE method = 'GET' AND resource = 'grades' AND status = 200),
params AS (
  SELECT request_id, ts, role, student_id,
         CASE WHEN sp IS NULL THEN NULL WHEN strpos(sp, '=') = 0 THEN ''
              ELSE substr(sp, strpos(sp, '=') + 1) END AS s_text,
         CASE WHEN mp IS NULL THEN NULL WHEN strpos(mp, '=') = 0 THEN ''
              ELSE substr(mp, strpos(mp, '=') + 1) END AS m_text
  FROM reads),
keys AS (
  SELECT *, CASE WHEN regexp_full_match(s_text, '[+-]?[0-9]+') THEN TRY_CAST(s_text AS BIGINT) END AS s_val,
            CASE WHEN regexp_full_match(m_text, '[+-]?[0-9]+') THEN TRY_CAST(m_text AS BIGINT) END AS m_val
  FROM params)
"""

MARKS_EXPOSURE_SQL = GRADE_READ_STEPS_SQL + """,
shown AS (
  SELECT DISTINCT k.request_id, k.ts, k.role, s.student_id
  FROM keys k JOIN (SELECT DISTINCT student_id, semester_id FROM scores) s ON
     CASE WHEN k.role IS NOT DISTINCT FROM 'student' THEN s.student_id = k.student_id
          ELSE (k.s_text IS NULL OR k.s_text = '' OR s.student_id = k.s_val)
           AND (k.m_text IS NULL OR k.m_text = '' OR s.semester_id = k.m_val) END)
SELECT t.id AS student_id, count(*) FILTER (WHERE s.role = 'student') AS own_reads,
       count(s.request_id) FILTER (WHERE s.role IS DISTINCT FROM 'student') AS other_reads,
       max(s.ts) FILTER (WHERE s.role IS DISTINCT FROM 'student') AS last_other_read
FROM students t LEFT JOIN shown s ON s.student_id = t.id GROUP BY t.id
"""

GRADES_READS_SERVED_SQL = GRADE_READ_STEPS_SQL + """
SELECT k.request_id, k.role,
  (SELECT count(*) FROM scores s WHERE
     CASE WHEN k.role IS NOT DISTINCT FROM 'student' THEN s.student_id = k.student_id
          ELSE (k.s_text IS NULL OR k.s_text = '' OR s.student_id = k.s_val)
           AND (k.m_text IS NULL OR k.m_text = '' OR s.semester_id = k.m_val) END
  ) AS rows_returned
FROM keys k
"""

REMOVED_ACCOUNT_ACCESS_SQL = ACCESS_STEPS_SQL + """,
    removed AS (SELECT u.id AS user_id, u.student_id, min(c.seq) AS removed_seq, arg_min(c.ts, c.seq) AS removed_at
                FROM users u JOIN changes c ON c.target_id = u.student_id
                WHERE c.entity = 'students' AND c.op = 'delete' GROUP BY u.id, u.student_id),
    left_open AS (SELECT r.user_id, r.removed_at, s.session_id, s.expires_at FROM removed r JOIN sessions s
                  ON s.user_id = r.user_id AND s.issued_at < r.removed_at AND s.expires_at > r.removed_at),
    spans AS (SELECT user_id, count(*) AS open_sessions, max(expires_at) AS open_until FROM left_open GROUP BY user_id),
    used AS (SELECT o.user_id, count(*) FILTER (d.method = 'GET') AS reads,
                    count(*) FILTER (d.method <> 'GET') AS writes, max(d.ts) AS last_used
             FROM left_open o JOIN decisions d ON d.credential = o.session_id
             WHERE d.status = 200 AND d.ts >= o.removed_at GROUP BY o.user_id)
    SELECT r.user_id, r.student_id, r.removed_seq, r.removed_at, coalesce(s.open_sessions, 0) AS open_sessions,
           s.open_until, coalesce(u.reads, 0) AS reads, coalesce(u.writes, 0) AS writes, u.last_used
    FROM removed r LEFT JOIN spans s USING (user_id) LEFT JOIN used u USING (user_id)
"""
