"""Mark sheets, subject names and standing against plain-Python models. All rows are made up."""

from __future__ import annotations

import random
import unicodedata

import pytest

from frames import rows_of
from test_plans import plan_text

from registrar.operators import marks
from registrar.operators.common import materialize
from registrar.operators.marks import import_mark_sheet, semester_standing, unify_subject_names

SHEET = "line bigint, student_code string, semester_name string, subject_name string, score double"
SCORES = "id bigint, student_id bigint, semester_id bigint, subject_name string, score double, note string"


def import_one_by_one(sheet, scores, students, semesters):
    """The import as a loop over the lines."""
    def only(rows, at, text):
        ids = [r[0] for r in rows if r[at] == text]
        return ids[0] if text not in (None, "") and len(ids) == 1 else None

    table, report = [list(r) for r in scores], []
    free = max((r[0] for r in table), default=0) + 1
    for line, code, term, subject, mark in sorted(sheet, key=lambda r: r[0]):
        student, semester = only(students, 1, code), only(semesters, 1, term)
        if None in (student, semester, subject, mark):
            report.append((line, "reject", student, semester, None))
            continue
        held = [r for r in table if r[1:4] == [student, semester, subject]]
        if held:
            row, action = max(held, key=lambda r: r[0]), "update"
            row[4] = mark
        else:
            row, action = [free, student, semester, subject, mark, None], "insert"
            table.append(row)
            free += 1
        report.append((line, action, student, semester, row[0]))
    return report, table


@pytest.fixture(scope="module")
def sheet_case(spark):
    pick = random.Random(5)
    students = [(1, "A", "x"), (2, "B", "x"), (3, "B", "x"), (4, "", "x"), (5, None, "x"), (6, "a", "x"), (7, "C ", "x")]
    semesters = [(1, "T1"), (2, "T2"), (3, "T2"), (4, "T4 ")]
    subjects = ["Toán", "toán", unicodedata.normalize("NFD", "Toán"), "", None]
    scores = [(i * 3, pick.choice([1, 6, 7, None]), pick.choice([1, 4, None]), pick.choice(subjects),
               pick.choice([5.0, None]), f"n{i}") for i in range(40)]
    sheet = [(i * 7, pick.choice(["A", "A", "a", "B", "C ", "C", "", None]), pick.choice(["T1", "T1", "T4 ", "T2", None]),
              pick.choice(subjects), pick.choice([1.0, 2.5, 9.0, None])) for i in range(300)]
    pick.shuffle(sheet)
    frames = (spark.createDataFrame(scores, SCORES),
              spark.createDataFrame(students, "id bigint, student_code string, full_name string"),
              spark.createDataFrame(semesters, "id bigint, name string"))
    return sheet, frames, import_one_by_one(sheet, scores, students, semesters)


def test_sheet_import_equals_applying_line_by_line(spark, sheet_case):
    sheet, (scores, students, semesters), (report, table) = sheet_case
    done = import_mark_sheet(spark.createDataFrame(sheet, SHEET), scores, students, semesters)
    assert {"insert", "update", "reject"} == {r[1] for r in report}
    assert [tuple(r) for r in done.lines.orderBy("line").collect()] == report
    assert [list(r) for r in done.scores.orderBy("id").collect()] == sorted(table)
    rejected = {r.line: r.reason for r in done.rejected.collect()}
    assert set(rejected) == {r[0] for r in report if r[1] == "reject"} and None not in rejected.values()
    assert "several fit the student code" in rejected.values() and "unknown student code" in rejected.values()


def test_marks_are_matched_without_sorting_texts_made_for_them(spark, sheet_case, monkeypatch):
    sheet, frames, _ = sheet_case
    plans = []
    monkeypatch.setattr(marks, "materialize", lambda df: plans.append(plan_text(df)) or materialize(df))
    marks.import_mark_sheet(spark.createDataFrame(sheet, SHEET), *frames)
    matched = [p for p in plans if "max_by" in p]
    assert matched and not any("SortAggregate" in p or "to_json" in p for p in matched)


def test_second_import_changes_nothing(spark, sheet_case):
    sheet, (scores, students, semesters), _ = sheet_case
    lines = spark.createDataFrame(sheet, SHEET)
    once = import_mark_sheet(lines, scores, students, semesters).scores
    again = import_mark_sheet(lines, once, students, semesters)
    assert rows_of(again.scores) == rows_of(once)
    assert again.lines.where("action = 'insert'").isEmpty()


def test_empty_sheet_and_empty_table(spark, sheet_case):
    sheet, (scores, students, semesters), _ = sheet_case
    lines = spark.createDataFrame(sheet, SHEET)
    assert rows_of(import_mark_sheet(lines.limit(0), scores, students, semesters).scores) == rows_of(scores)
    first = import_mark_sheet(lines, scores.limit(0), students, semesters).scores
    assert first.agg({"id": "min"}).first()[0] == 1


def test_subject_names_get_their_most_frequent_clean_spelling(spark):
    nfd = unicodedata.normalize("NFD", "Toán")
    names = (["Toán"] * 3 + [nfd] * 2 + [" toán"] * 4 + ["TOÁN　"] + ["Toan"] + ["Vật  lý", "vật lý"]
             + [None, " ", ""] + ["a\x1fb", "a b"])
    scores = spark.createDataFrame(list(enumerate(names)), "id bigint, subject_name string")
    report, unified = unify_subject_names(scores)
    expected = {"Toán": "Toán", nfd: "Toán", " toán": "Toán", "TOÁN　": "Toán", "Toan": "Toan",
                "Vật  lý": "Vật lý", "vật lý": "Vật lý", " ": "", "": "", "a\x1fb": "a\x1fb", "a b": "a b"}
    assert {r.subject_name: (r.unified_name, r.entries) for r in report.collect()} == {
        n: (u, names.count(n)) for n, u in expected.items()}
    assert {r.id: r.subject_name for r in unified.collect()} == {i: expected.get(n) for i, n in enumerate(names)}
    assert rows_of(unify_subject_names(unified)[1]) == rows_of(unified)


def test_equal_means_share_a_rank_and_missing_majors_form_a_group(spark, golden):
    marks = spark.createDataFrame(
        [(1, 1, 1, 8.0), (2, 2, 1, 8.0), (3, 3, 1, 5.0), (4, 1, 2, 10.0), (5, 1, 2, 11.0), (6, 9, 1, 9.0), (7, 1, 3, 9.0)],
        "id bigint, student_id bigint, semester_id bigint, score double")
    students = spark.createDataFrame([(1, None), (2, None), (3, None)], "id bigint, major string")
    assert rows_of(semester_standing(marks, students, golden["semesters"])) == [
        (1, 1, None, 1, 8.0, None, 1, 3), (1, 2, None, 1, 10.0, 8.0, 1, 1),
        (2, 1, None, 1, 8.0, None, 1, 3), (3, 1, None, 1, 5.0, None, 3, 3)]
