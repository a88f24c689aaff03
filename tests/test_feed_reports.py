"""Reports on the write feed against the one-at-a-time model in ``sequential.py``."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import make_changes, rows_of
from registrar.operators import accounts, reads
from registrar.plans import feed_reports, jobs
from registrar.plans.change_log import apply_change_log
from registrar.sources import read_table, read_tables
from sequential import apply_feed
from test_written_jobs import written

TABLES = ("students", "users", "semesters", "courses", "scores")
SCORE = ("student_id", "semester_id", "subject_name", "score")


def apply_to(tables, changes):
    return apply_change_log(*[tables[n] for n in TABLES], changes)


def history_of(model, feed):
    """Every version of every score, seen by looking at the table after each change."""
    now = {i: (1, None, tuple(r[c] for c in SCORE)) for i, r in model["scores"].items()}
    ended = []

    def look(seq, outcome):
        entity, op, target, status, new_id = outcome
        scores = model["scores"]
        for i in [i for i in now if i not in scores]:
            version, start, values = now.pop(i)
            ended.append((i, version, start, seq, "delete" if entity == "scores" else "student_delete", *values))
        if entity == "scores" and status == 200 and op != "delete":
            i = new_id if op == "insert" else target
            version, start, values = now.get(i, (0, None, None))
            if version:
                ended.append((i, version, start, seq, "update", *values))
            now[i] = (version + 1, seq, tuple(scores[i][c] for c in SCORE))

    apply_feed(model, feed, after_each=look)
    return ended + [(i, version, start, None, None, *values) for i, (version, start, values) in now.items()]


@pytest.mark.parametrize("width", [65536, 7])
def test_score_history_equals_a_look_after_each_change(spark, data_dir, width):
    source = f"{data_dir}/odd"
    tables, changes = read_tables(spark, source, TABLES), read_table(spark, source, "changes")
    model = {n: {r["id"]: r.asDict() for r in tables[n].collect()} for n in TABLES}
    expected = history_of(model, [r.asDict() for r in changes.collect()])
    found = feed_reports.score_history(tables["scores"], apply_to(tables, changes), width)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_delta_turns_the_old_tables_into_the_new_ones(spark, data_dir):
    source = f"{data_dir}/odd"
    tables, changes = read_tables(spark, source, TABLES), read_table(spark, source, "changes")
    old = {n: {r["id"]: r.asDict() for r in tables[n].collect()} for n in TABLES}
    new = {n: {i: dict(r) for i, r in t.items()} for n, t in old.items()}
    apply_feed(new, [r.asDict() for r in changes.collect()])
    expected = []
    for n in TABLES:
        for i in old[n].keys() | new[n].keys():
            a, b = old[n].get(i), new[n].get(i)
            changed = sorted(c for c in a if str(a[c]) != str(b[c])) if a and b else None
            if changed != []:
                expected.append((n, i, "update" if changed else "insert" if b else "delete", changed))
    found = jobs.records_delta(spark, source)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    for n in TABLES:
        rows = {r["id"]: r.asDict() for r in written(spark, "records_delta", f"{n}_rows").collect()}
        gone = {r["id"] for r in written(spark, "records_delta", f"{n}_deleted").collect()}
        patched = {i: r for i, r in (old[n] | rows).items() if i not in gone}
        assert {i: str(sorted(r.items())) for i, r in patched.items()} == {
            i: str(sorted(r.items())) for i, r in new[n].items()}, n


def test_rejected_changes_and_their_reasons(spark, golden):
    # made-up changes, one for each reason
    rows = [(1, "scores", "update", 999, '{"score":1}', "no_target"), (2, "scores", "insert", None, "[1]", "no_object"),
            (3, "courses", "insert", None, None, "no_object"), (4, "courses", "update", 1, "{}", "empty"),
            (5, "scores", "update", 1, '{"id":5,"score":"x"}', "unknown_column"),
            (6, "scores", "update", 1, '{"colour":5}', "unknown_column"),
            (7, "scores", "update", 1, '{"score":"x"}', "bad_value"),
            (8, "students", "insert", None, '{"student_code":null}', "no_student_code"),
            (9, "scores", "update", 1, '{"score":1}', None), (10, "students", "delete", 9, None, "no_target")]
    changes = make_changes(spark, [r[:5] for r in rows])
    changes = changes.unionByName(changes.limit(4))
    found = feed_reports.rejected_changes(changes, apply_to(golden, changes)).collect()
    assert sorted((r.seq, r.entity, r.op, r.target_id, r.body, r.reason) for r in found) == [
        (*r[:5], r[5]) for r in rows if r[5]]


def test_rejected_and_applied_changes_are_all_changes(spark, data_dir):
    source = f"{data_dir}/odd"
    rejected = {r.seq: r.status for r in jobs.rejected_changes(spark, source).collect()}
    outcomes = {r.seq: r.status for r in jobs.apply_change_log(spark, source).collect()}
    assert rejected == {seq: status for seq, status in outcomes.items() if status != 200}


def test_reconciled_accounts_need_no_more_mending(spark, data_dir):
    source = f"{data_dir}/odd"
    users, students = read_table(spark, source, "users"), read_table(spark, source, "students")
    report, mended = accounts.accounts_reconcile(users, students)
    touched = {r.user_id for r in report.collect()}
    assert touched and accounts.accounts_reconcile(mended, students)[0].count() == 0
    same = [r for r in rows_of(users) if r[0] not in touched]
    assert [r for r in rows_of(mended) if r[0] not in touched] == same


def test_transcripts_list_every_mark_latest_semester_first(spark, data_dir):
    source = f"{data_dir}/odd"
    tables = {n: [r.asDict() for r in read_table(spark, source, n).collect()] for n in ("students", "scores", "semesters")}
    semesters = {r["id"]: r for r in tables["semesters"]}

    def order(mark):
        day = semesters.get(mark["semester_id"], {}).get("start_date")
        return (day is None, -(day or dt.date.min).toordinal(), mark["semester_id"] is None,
                -(mark["semester_id"] or 0), mark["id"])

    expected = []
    for s in tables["students"]:
        marks = sorted((m for m in tables["scores"] if m["student_id"] == s["id"]), key=order)
        expected.append((s["id"], s["student_code"], s["full_name"], s["major"], [
            (m["id"], m["semester_id"], semesters.get(m["semester_id"], {}).get("name"), m["subject_name"], m["score"])
            for m in marks]))
    found = jobs.student_transcripts(spark, source)
    assert found.columns == ["student_id", "student_code", "full_name", "major", "marks"]
    assert sorted(str((*r[:4], [tuple(m) for m in r.marks])) for r in found.collect()) == sorted(map(str, expected))


def test_transcript_without_marks_is_an_empty_list(spark, golden):
    none = reads.student_transcripts(golden["students"], golden["scores"].limit(0), golden["semesters"])
    assert [r.marks for r in none.collect()] == [[], [], []]
