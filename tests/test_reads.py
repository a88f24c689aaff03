"""Reads: role scoping, optional filters, the catalog and its order."""

from __future__ import annotations

import contextlib
import io

from registrar.operators import reads as R
from registrar.plans import jobs
from registrar.sources import read_table


def ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_students_visible_scoping(golden):
    st = golden["students"]
    assert ids(R.students_visible(st, "student", 1)) == [1]
    assert ids(R.students_visible(st, None, None)) == [1, 2, 3]
    assert ids(R.students_visible(st, "Student", 1)) == [1, 2, 3]
    assert ids(R.students_visible(st, "student", None)) == []


def test_scores_visible_ignores_a_students_filters(golden):
    sc = golden["scores"]
    assert ids(R.scores_visible(sc, "student", 1, "2", "1")) == [1, 2]
    assert ids(R.scores_visible(sc, "student", None)) == []
    assert ids(R.scores_visible(sc, "admin", None, "2", None)) == [3]


def test_scores_search_shapes(golden):
    sc = golden["scores"]
    assert ids(R.scores_search(sc)) == [1, 2, 3, 4]
    assert ids(R.scores_search(sc, "1")) == [1, 2]
    assert ids(R.scores_search(sc, None, "1")) == [1, 3, 4]
    assert ids(R.scores_search(sc, "1", "1")) == [1]
    assert ids(R.scores_search(sc, "")) == [1, 2, 3, 4]
    assert ids(R.scores_search(sc, "0")) == []
    assert ids(R.scores_search(sc, "1abc")) == []


def test_course_catalog_order_and_dangling_names(golden):
    cat = R.course_catalog(golden["courses"], golden["semesters"], golden["users"]).collect()
    assert [(r.id, r.semester_name, r.teacher_name) for r in cat] == [
        (4, None, None), (3, None, "admin"), (2, "2024-2", None), (1, "2024-1", "staff")]
    by = R.course_catalog_by_semester(golden["courses"], golden["semesters"], golden["users"],
                                      "99").collect()
    assert [(r.id, r.semester_name) for r in by] == [(3, None)]


def test_semesters_latest_first(golden):
    assert [r.id for r in R.semesters_latest_first(golden["semesters"]).collect()] == [2, 1, 3]


def test_first_account_is_chosen_before_the_token(golden):
    got = {r.student_id: r.user_id for r in R.first_account_per_student(golden["users"]).collect()}
    assert got == {1: 3, 2: 4, 3: 6, 9: 7}


def test_user_by_username_is_exact_and_hides_password(golden):
    got = R.user_by_username(golden["users"], "SV1")
    assert "password" not in got.columns
    assert ids(got) == [3]
    assert ids(R.user_by_username(golden["users"], "sv1")) == []


def test_student_contacts_drop_orphan_accounts(golden):
    got = R.student_contacts(golden["users"], golden["students"])
    assert ids(got, "user_id") == [3, 4, 5, 6]


def test_filters_reach_the_parquet_scan(spark, data_dir):
    from registrar.sources import read_table
    plan = R.scores_search(read_table(spark, f"{data_dir}/sf0.001", "scores"), None, "3")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        plan.explain("formatted")
    text = buf.getvalue()
    assert "PushedFilters: [IsNotNull(semester_id), EqualTo(semester_id,3)]" in text


def test_catalog_equals_a_plain_lookup(spark, data_dir):
    rows = {n: [r.asDict() for r in read_table(spark, f"{data_dir}/odd", n).collect()] for n in ("courses", "semesters", "users")}
    terms, accounts = ({r["id"]: r[c] for r in rows[n]} for n, c in (("semesters", "name"), ("users", "username")))
    want = [c | {"semester_name": terms.get(c["semester_id"]), "teacher_name": accounts.get(c["teacher_id"])}
            for c in sorted(rows["courses"], key=lambda c: -c["id"])]
    for job in (jobs.course_catalog, jobs.course_catalog_export):
        assert [r.asDict() for r in job(spark, f"{data_dir}/odd").collect()] == want
    assert [r.asDict() for r in jobs.course_catalog_by_semester(spark, f"{data_dir}/odd").collect()] == [
        c for c in want if c["semester_id"] == 16]
