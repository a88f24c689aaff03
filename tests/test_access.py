"""Logins, sessions and access decisions on hand-written feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from registrar.operators import access as A

T = dt.datetime(2025, 1, 6, 8, 0, 0)


def _logins(spark, rows):
    return spark.createDataFrame(rows, "attempt_id bigint, ts timestamp_ntz, username string, "
                                       "password_ok boolean")


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, ts, h, m, r, None) for i, ts, h, m, r in rows],
        "request_id bigint, ts timestamp_ntz, auth_header string, method string, "
        "resource string, query string")


def test_login_outcomes_exact_username(spark, golden):
    lg = _logins(spark, [(1, T, "SV1", True), (2, T, "SV1", False), (3, T, "sv1", True),
                         (4, T, None, True), (5, T, "SV1", None), (5, T, "SV1", None)])
    got = {r.attempt_id: (r.status, r.user_id) for r in
           A.login_outcomes(lg, golden["users"]).collect()}
    assert got == {1: (200, 3), 2: (401, None), 3: (404, None), 4: (404, None), 5: (401, None)}


def test_session_lifetime_and_headers(spark, golden):
    sessions = A.sessions_from(_logins(spark, [(1, T, "SV1", True)]), golden["users"])
    s = sessions.first()
    assert s.expires_at - s.issued_at == dt.timedelta(hours=24)
    # Made-up authorization headers covering each way a credential can fail.
    rq = _requests(spark, [
        (1, T, None, "GET", "grades"), (2, T, "", "GET", "grades"),
        (3, T, "Bearer", "GET", "grades"), (4, T, "Basic 1", "GET", "grades"),
        (5, T + dt.timedelta(hours=23, minutes=59, seconds=59), "Bearer 1", "GET", "grades"),
        (6, T + dt.timedelta(hours=24), "Bearer 1", "GET", "grades"),
        (7, T, "Bearer  1", "GET", "grades"), (8, T, "Bearer 1 x", "GET", "grades"),
        (9, T - dt.timedelta(seconds=1), "Bearer 1", "GET", "grades"),
        (10, T, "Bearer abc", "GET", "grades"), (11, T, "Bearer 2", "GET", "grades")])
    got = {r.request_id: r.status for r in A.request_authentication(rq, sessions).collect()}
    assert got == {1: 401, 2: 401, 3: 403, 4: 200, 5: 200, 6: 403, 7: 403, 8: 200, 9: 403,
                   10: 403, 11: 403}


ROLES = {"student": "student", "other": "teacher", "admin": "admin", "null": None}
# (resource, method) -> allowed roles, from the route rules.
MATRIX = {
    ("students", "GET"): {"student", "other", "admin", "null"},
    ("grades", "GET"): {"student", "other", "admin", "null"},
    ("courses", "GET"): {"student", "other", "admin", "null"},
    ("semesters", "GET"): {"student", "other", "admin", "null"},
    ("grades", "POST"): {"other", "admin", "null"},
    ("grades", "PUT"): {"other", "admin", "null"},
    ("grades", "DELETE"): {"admin"},
}


@pytest.mark.parametrize("role_key", list(ROLES))
def test_route_matrix(spark, role_key):
    sessions = spark.createDataFrame(
        [(1, 10, ROLES[role_key], None, T, T + dt.timedelta(hours=24))],
        "session_id bigint, user_id bigint, role string, student_id bigint, "
        "issued_at timestamp_ntz, expires_at timestamp_ntz")
    rows, expect, i = [], {}, 0
    for resource in ("students", "grades", "courses", "semesters", "files"):
        for method in ("GET", "POST", "PUT", "DELETE", "PATCH"):
            i += 1
            rows.append((i, T, "Bearer 1", method, resource))
            if resource == "files" or method == "PATCH":
                expect[i] = 404
            else:
                allowed = MATRIX.get((resource, method), {"admin"})
                expect[i] = 200 if role_key in allowed else 403
    got = {r.request_id: r.status for r in
           A.request_authorization(_requests(spark, rows), sessions).collect()}
    assert got == expect


def test_fail_open_writes_flags_inexact_roles(spark):
    sessions = spark.createDataFrame(
        [(s, s, role, None, T, T + dt.timedelta(hours=24)) for s, role in
         ((1, "teacher"), (2, "Student"), (3, "admin "), (4, None), (5, "admin"), (6, "student"))],
        "session_id bigint, user_id bigint, role string, student_id bigint, "
        "issued_at timestamp_ntz, expires_at timestamp_ntz")
    rq = _requests(spark, [(s, T, f"Bearer {s}", "POST", "grades") for s in range(1, 7)])
    flagged = A.fail_open_writes(A.decide_requests(rq, sessions))
    assert sorted(r.request_id for r in flagged.collect()) == [1, 2, 3, 4]


def test_query_parameters_and_rows_served(spark, golden):
    sessions = spark.createDataFrame(
        [(1, 3, "student", 1, T, T + dt.timedelta(hours=24)),
         (2, 1, "admin", None, T, T + dt.timedelta(hours=24))],
        "session_id bigint, user_id bigint, role string, student_id bigint, "
        "issued_at timestamp_ntz, expires_at timestamp_ntz")
    rows = [(1, T, "Bearer 1", "GET", "grades", "studentId=2"),
            (2, T, "Bearer 2", "GET", "grades", None),
            (3, T, "Bearer 2", "GET", "grades", "studentId=1&semesterId=1"),
            (4, T, "Bearer 2", "GET", "grades", "studentId=12abc"),
            (5, T, "Bearer 2", "GET", "grades", "semesterId=&studentId=1"),
            (6, T, "Bearer 2", "GET", "grades", "semester_id=2")]
    rq = spark.createDataFrame(rows, "request_id bigint, ts timestamp_ntz, auth_header string, "
                                     "method string, resource string, query string")
    got = {r.request_id: r.rows_returned for r in
           A.grades_reads_served(A.decide_requests(rq, sessions), golden["scores"]).collect()}
    assert got == {1: 2, 2: 4, 3: 1, 4: 0, 5: 2, 6: 4}
