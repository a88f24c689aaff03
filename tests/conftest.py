"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
HERE = os.path.dirname(os.path.abspath(__file__))
if HERE not in sys.path:
    sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from registrar.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session("registrar-tests", master="local[8]", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": f"{scratch}/checkpoints",
                             "spark.driver.memory": "8g",
                             "spark.sql.warehouse.dir": f"{scratch}/warehouse",
                             "spark.driver.extraJavaOptions":
                                 f"-Dderby.system.home={scratch}/derby"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def golden(spark):
    """Small record tables, made up for the tests, with the awkward cases: a student
    with two accounts, an account of a student that does not exist, empty and NULL
    tokens, a semester without a date, courses pointing at nothing."""
    import datetime as dt
    students = spark.createDataFrame(
        [(1, "SV1", "An", "CS"), (2, "SV2", "Bình", "EE"), (3, "SV3", "Chi", "CS")],
        "id bigint, student_code string, full_name string, major string")
    users = spark.createDataFrame(
        [(1, "admin", "x", "admin", None, None), (2, "staff", "x", "teacher", None, None),
         (3, "SV1", "x", "student", 1, "t1"), (4, "SV2", "x", "student", 2, None),
         (5, "alt2", "x", "student", 2, "t2"), (6, "SV3", "x", "student", 3, ""),
         (7, "SV9", "x", "student", 9, "t9")],
        "id bigint, username string, password string, role string, student_id bigint, "
        "fcm_token string")
    semesters = spark.createDataFrame(
        [(1, "2024-1", dt.date(2024, 1, 1)), (2, "2024-2", dt.date(2024, 7, 1)),
         (3, "draft", None)], "id bigint, name string, start_date date")
    courses = spark.createDataFrame(
        [(1, 1, 2, "Toán"), (2, 2, None, "Lý"), (3, 99, 1, "Hóa"), (4, None, 99, "Văn")],
        "id bigint, semester_id bigint, teacher_id bigint, name string")
    scores = spark.createDataFrame(
        [(1, 1, 1, "Toán", 8.5), (2, 1, 2, "Lý", 7.0), (3, 2, 1, "Toán", 6.0),
         (4, 9, 1, "Toán", 5.0)],
        "id bigint, student_id bigint, semester_id bigint, subject_name string, score double")
    return {"students": students, "users": users, "semesters": semesters,
            "courses": courses, "scores": scores}
