"""Jobs without expected-result SQL against plain-Python models, on the odd tables."""

from __future__ import annotations

import pytest

from registrar.operators import changes as C
from registrar.operators import notify as N
from registrar.plans import change_log as L
from registrar.sources import read_table, read_tables
from sequential import apply_feed, parse


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    src = f"{data_dir}/odd"
    t = read_tables(spark, src)
    changes = read_table(spark, src, "changes")
    feed = {}
    for r in changes.collect():
        feed.setdefault(r.seq, r.asDict())
    return t, changes, feed


def _first_tokens(users_rows):
    first = {}
    for u in sorted(users_rows, key=lambda u: u["id"]):
        if u["student_id"] is not None and u["student_id"] not in first:
            first[u["student_id"]] = u["fcm_token"]
    return {s: tok for s, tok in first.items() if tok not in (None, "")}


def _subject(fields):
    if "subject_name" not in fields:
        return "undefined"
    return "null" if fields["subject_name"] is None else fields["subject_name"]


def _body_student(fields):
    v = fields.get("student_id")
    return int(v) if v is not None else None


def test_ingest_matches_model(odd):
    _, changes, feed = odd
    got = {r.seq: (r.usable, r.fields) for r in C.ingest_changes(changes).collect()}
    assert set(got) == set(feed)
    for seq, c in feed.items():
        ok, fields = parse(c["entity"], c["op"], c["body"])
        assert got[seq][0] == ok, (seq, c["body"])
        if ok and c["op"] != "delete":
            assert got[seq][1] == fields, (seq, c["body"])


def test_notifications_match_model(odd):
    t, changes, feed = odd
    users = [r.asDict() for r in t["users"].collect()]
    students = {r.id for r in t["students"].collect()}
    score_ids = {r.id for r in t["scores"].collect()}
    tokens = _first_tokens(users)
    added, updated = {}, {}
    for seq, c in feed.items():
        if c["entity"] != "scores" or c["op"] not in ("insert", "update"):
            continue
        ok, fields = parse("scores", c["op"], c["body"])
        if not ok:
            continue
        sid = _body_student(fields)
        if sid is None or sid not in tokens:
            continue
        if c["op"] == "insert" and sid in students:
            added[seq] = (sid, tokens[sid], "Điểm mới", f"Môn {_subject(fields)} đã được nhập điểm")
        if c["op"] == "update" and c["target_id"] in score_ids:
            updated[seq] = (sid, tokens[sid], "Điểm đã cập nhật",
                            f"Môn {_subject(fields)} đã được cập nhật điểm")
    got_added = {r.seq: tuple(r)[1:] for r in
                 N.notify_score_added(changes, t["users"], t["students"]).collect()}
    got_updated = {r.seq: tuple(r)[1:] for r in
                   N.notify_score_updated(changes, t["users"], t["scores"]).collect()}
    assert got_added == added
    assert got_updated == updated


def test_score_write_notifications_match_model(odd):
    t, changes, feed = odd
    users = [r.asDict() for r in t["users"].collect()]
    students = {r.id for r in t["students"].collect()}
    tokens = _first_tokens(users)
    model = {"scores": {r.id: r.asDict() for r in t["scores"].collect()}, "users": {}}
    outcomes = apply_feed(model, list(feed.values()), entities=("scores",), cascade=False,
                          accounts=False)
    want = {}
    for seq, (_, op, _, status, _) in outcomes.items():
        if status != 200 or op == "delete":
            continue
        _, fields = parse("scores", op, feed[seq]["body"])
        sid = _body_student(fields)
        if sid is None or sid not in tokens or (op == "insert" and sid not in students):
            continue
        title, verb = (("Điểm mới", "nhập") if op == "insert" else ("Điểm đã cập nhật", "cập nhật"))
        want[seq] = (sid, tokens[sid], title, f"Môn {_subject(fields)} đã được {verb} điểm")
    outbox, _ = L.score_write_notifications(changes, t["scores"], t["users"], t["students"])
    assert {r.seq: tuple(r)[1:] for r in outbox.collect()} == want


def test_student_admission_matches_model(odd):
    t, changes, feed = odd
    model = {"students": {r.id: r.asDict() for r in t["students"].collect()},
             "users": {r.id: r.asDict() for r in t["users"].collect()}}
    inserts = [c for c in feed.values() if c["entity"] == "students" and c["op"] == "insert"]
    outcomes = apply_feed(model, inserts, entities=("students",))
    report, _, users = L.student_admission(changes, t["students"], t["users"])
    got = {r.seq: (r.status, r.student_id, r.user_id, r.username) for r in report.collect()}
    want = {}
    for seq, (_, _, _, status, new_id) in outcomes.items():
        if status == 200:
            acct = next(u for u in model["users"].values() if u["student_id"] == new_id
                        and u["role"] == "student" and u["password"] is None
                        and u["id"] not in {r.id for r in t["users"].collect()})
            want[seq] = (200, new_id, acct["id"], acct["username"])
        else:
            want[seq] = (500, None, None, None)
    assert got == want
    assert users.count() == len(model["users"])
