"""Change parsing and application on hand-written feeds."""

from __future__ import annotations

import pytest
from frames import make_changes


from registrar.operators import accounts as U
from registrar.operators import changes as C
from registrar.operators import notify as N
from registrar.operators.changes import entity_changes, ingest_changes, store_ingested
from registrar.plans import change_log as L


def test_ingest_rules(spark):
    # Made-up bodies covering every rejection reason, plus accepted edge cases.
    rows = [(1, "scores", "insert", None, "{}"),
            (2, "scores", "insert", None, "{bad"),
            (3, "scores", "insert", None, '{"nope":1}'),
            (4, "scores", "insert", None, '{"student_id":"x"}'),
            (5, "scores", "insert", None, '{"id":7}'),
            (6, "scores", "insert", None, '{"student_id":"7"}'),
            (7, "scores", "update", 1, '{"score":"8,5"}'),
            (8, "semesters", "update", 1, '{"start_date":"2025-13-40"}'),
            (9, "semesters", "update", 1, '{"start_date":null}'),
            (10, "students", "insert", None, '{"full_name":"X"}'),
            (11, "students", "insert", None, '{"student_code":""}'),
            (12, "scores", "delete", 3, '{bad'),
            (13, "scores", "insert", None, None),
            (14, "scores", "insert", None, '{"a":1} trailing'),
            (15, "students", "update", 2, '{"student_code":0}'),
            (16, "scores", "insert", None, '{"subject_name":"M\\u00f4n"}'),
            (16, "scores", "insert", None, '{"subject_name":"M\\u00f4n"}')]
    got = {r.seq: r for r in C.ingest_changes(make_changes(spark, rows)).collect()}
    assert len(got) == 16
    usable = {s for s, r in got.items() if r.usable}
    assert usable == {6, 9, 11, 12, 15, 16}
    assert got[6].fields == {"student_id": "7"}
    assert got[9].fields == {"start_date": None}
    assert got[12].fields is None
    assert got[15].fields == {"student_code": "0"}
    assert got[16].fields == {"subject_name": "Môn"}
    assert all(r.error for r in got.values() if not r.usable)


def test_bodies_must_be_exactly_one_json_object(spark):
    # Made-up bodies that a lenient reader would take for an object.
    bad = ['{"score":1}}', '{"score":1}{"score":2}', "{'score':5}", '{"score":1}]}', '{"score":1},{"score":2}',
           '{"score":1},{"end":"1"}]}', '[{"score":1}]', '{"score":01}', '{"score":NaN}', '{"score":1', '{score:1}',
           '{"score":1.}', '7', 'null', ' ']
    got = C.ingest_changes(make_changes(spark, [(i, "scores", "update", 1, b) for i, b in enumerate(bad)])).collect()
    assert [bad[r.seq] for r in got if r.usable or r.fields is not None] == []
    assert {r.error for r in got} == {"body is not a JSON object"}


def test_a_filter_on_parsed_changes_does_not_repeat_the_parse(spark):
    changes = make_changes(spark, [(1, "scores", "insert", None, '{"score":1}'), (2, "scores", "insert", None, "{bad")])
    refused = C.ingest_changes(changes).where("NOT usable AND entity = 'scores'")
    assert refused._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert [r.seq for r in refused.collect()] == [2]


def test_numbers_keep_their_text(spark):
    # Made-up values; the long one has more pieces than a recursive pattern could take.
    long = '\\"x: 5, ' * 20_000
    rows = {1: ('{"subject_name":7.50,"score": 1e1}', {"subject_name": "7.50", "score": "1e1"}),
            2: ('{"subject_name":"a: 7.50, \\":1,","score":-0.10 }', {"subject_name": 'a: 7.50, ":1,', "score": "-0.10"}),
            3: (f'{{"subject_name":"{long}","score":2.0}}', {"subject_name": '"x: 5, ' * 20_000, "score": "2.0"}),
            4: (' {"subject_name":[1, 2],"score":null}\n', {"subject_name": "[1,2]", "score": None}),
            5: ('{"subject_name":true}', {"subject_name": "true"})}
    got = C.ingest_changes(make_changes(spark, [(i, "scores", "update", 1, b) for i, (b, _) in rows.items()])).collect()
    assert {r.seq: r.fields for r in got} == {i: fields for i, (_, fields) in rows.items()}


def test_insert_ids_follow_seq_order(spark, golden):
    ch = make_changes(spark, [(30, "scores", "insert", None, '{"score":1}'),
                              (10, "scores", "insert", None, '{"score":2}'),
                              (11, "scores", "insert", None, '{"score":3}')])
    res = C.apply_changes(golden["scores"], ch, "scores")
    assert {r.seq: r.new_id for r in res.outcomes.collect()} == {10: 5, 11: 6, 30: 7}
    assert {r.id: r.score for r in res.table.where("id > 4").collect()} == {5: 2.0, 6: 3.0, 7: 1.0}


def test_update_last_writer_per_column(spark, golden):
    ch = make_changes(spark, [(1, "scores", "update", 1, '{"score":9}'),
                              (2, "scores", "update", 1, '{"subject_name":"Tin"}'),
                              (3, "scores", "update", 1, '{"score":null}')])
    row = C.apply_changes(golden["scores"], ch, "scores", ("update",)).table.where("id = 1").first()
    assert (row.student_id, row.semester_id, row.subject_name, row.score) == (1, 1, "Tin", None)


def test_repeated_delete_is_404(spark, golden):
    ch = make_changes(spark, [(1, "scores", "delete", 1, None), (2, "scores", "delete", 1, None),
                              (3, "scores", "delete", 99, None), (4, "scores", "delete", None, None)])
    res = C.apply_changes(golden["scores"], ch, "scores")
    assert {r.seq: r.status for r in res.outcomes.collect()} == {1: 200, 2: 404, 3: 404, 4: 404}
    assert sorted(r.id for r in res.table.collect()) == [2, 3, 4]


def test_update_of_a_row_inserted_earlier_in_the_feed(spark, golden):
    ch = make_changes(spark, [(1, "scores", "update", 5, '{"score":1}'),
                              (2, "scores", "insert", None, '{"score":2}'),
                              (3, "scores", "update", 5, '{"score":3}'),
                              (4, "scores", "delete", 5, None),
                              (5, "scores", "update", 5, '{"score":4}')])
    res = C.apply_changes(golden["scores"], ch, "scores")
    assert {r.seq: r.status for r in res.outcomes.collect()} == {
        1: 404, 2: 200, 3: 200, 4: 200, 5: 404}
    assert res.table.where("id = 5").count() == 0


def test_admission_and_accounts(spark, golden):
    ch = make_changes(spark, [(1, "students", "insert", None, '{"student_code":"SV4"}'),
                              (2, "students", "insert", None, '{"full_name":"X"}')])
    report, students, users = L.student_admission(ch, golden["students"], golden["users"])
    got = {r.seq: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (200, 4, 8, "SV4"), 2: (500, None, None, None)}
    new_user = users.where("id = 8").first()
    assert tuple(new_user) == (8, "SV4", None, "student", 4, None)
    assert students.count() == 4


def test_code_change_renames_all_accounts(spark, golden):
    ch = make_changes(spark, [(1, "students", "update", 2, '{"student_code":"NEW"}'),
                              (2, "students", "update", 2, '{"student_code":""}'),
                              (3, "students", "update", 9, '{"student_code":"Z"}')])
    report, students, users = L.student_profile_update(ch, golden["students"], golden["users"])
    assert {r.seq: r.status for r in report.collect()} == {1: 200, 2: 200, 3: 404}
    assert students.where("id = 2").first().student_code == ""
    names = {r.id: r.username for r in users.collect()}
    assert names[4] == names[5] == "NEW" and names[7] == "SV9"
    synced = {r.id: r.username for r in U.usernames_sync(golden["users"], golden["students"],
                                                          ch).collect()}
    assert synced == names


def test_withdrawal_cascades_even_for_missing_students(spark, golden):
    ch = make_changes(spark, [(1, "students", "delete", 2, None),
                              (2, "students", "delete", 9, None)])
    report, tables = L.student_withdrawal(ch, golden["students"], golden["users"],
                                          golden["scores"])
    assert [(r.seq, r.status) for r in report.collect()] == [(1, 200), (2, 404)]
    assert sorted(r.id for r in tables["students"].collect()) == [1, 3]
    assert sorted(r.id for r in tables["users"].collect()) == [1, 2, 3, 6]
    assert sorted(r.id for r in tables["scores"].collect()) == [1, 2]
    left = U.students_delete_cascade(golden["students"], golden["users"], golden["scores"], ch)
    assert left.count() == 2 + 4 + 2


def test_notifications(spark, golden):
    added = make_changes(spark, [
        (i, "scores", "insert", None, f'{{"student_id":{s},"subject_name":"Toán"}}')
        for i, s in ((1, 1), (2, 2), (3, 3), (4, 9))])
    out = N.notify_score_added(added, golden["users"], golden["students"]).collect()
    assert [(r.seq, r.fcm_token, r.title, r.message) for r in out] == [
        (1, "t1", "Điểm mới", "Môn Toán đã được nhập điểm")]
    upd = make_changes(spark, [(1, "scores", "update", 4, '{"student_id":9}'),
                               (2, "scores", "update", 1, '{"score":1}'),
                               (3, "scores", "update", 99, '{"student_id":1}'),
                               (4, "scores", "update", 2, '{"student_id":1,"subject_name":null}')])
    out = {r.seq: (r.fcm_token, r.message) for r in
           N.notify_score_updated(upd, golden["users"], golden["scores"]).collect()}
    assert out == {1: ("t9", "Môn undefined đã được cập nhật điểm"),
                   4: ("t1", "Môn null đã được cập nhật điểm")}


def test_score_write_notifications_counts_earlier_deletes(spark, golden):
    ch = make_changes(spark, [(1, "scores", "delete", 1, None),
                              (2, "scores", "update", 1, '{"student_id":1}'),
                              (3, "scores", "insert", None, '{"student_id":1,"subject_name":"A"}'),
                              (4, "scores", "update", 5, '{"student_id":1,"subject_name":"B"}')])
    outbox, table = L.score_write_notifications(ch, golden["scores"], golden["users"],
                                                golden["students"])
    assert sorted((r.seq, r.message) for r in outbox.collect()) == [
        (3, "Môn A đã được nhập điểm"), (4, "Môn B đã được cập nhật điểm")]


@pytest.mark.parametrize("body, field, text", [
    ('{"subject_name":"Toan [A]","score":7.50}', "score", "7.50"),
    ('{"subject_name":"a \\" {1} -2","score" : -0.10e+2 }', "subject_name", 'a " {1} -2'),
    ('{"subject_name":"a \\" {1} -2","score" : -0.10e+2 }', "score", "-0.10e+2"),
    ('{"subject_name":{"a":[7.50, "7.50", {"b":1.0}]}}', "subject_name", '{"a":[7.50,"7.50",{"b":1.0}]}'),
    ('{"subject_name":[]," score":1}', None, None),
    ('{"score":123456789012345678901234567890.10}', "score", "123456789012345678901234567890.10"),
    ('{"score":01}', None, None), ('{"score":1 2}', None, None), ('{"score":-}', None, None),
])
def test_numbers_stay_as_written(spark, body, field, text):
    row = ingest_changes(make_changes(spark, [(1, "scores", "update", 1, body)])).first()
    assert row.usable == (field is not None)
    assert field is None or row.fields[field] == text


def test_stored_feed_is_read_by_entity_and_op(spark):
    feed = make_changes(spark, [(1, "scores", "update", 1, '{"score":1}'), (2, "courses", "delete", 1, None),
                                (3, "", "insert", None, "{}")])
    stored = store_ingested(ingest_changes(feed))
    one = entity_changes(stored, "courses")
    assert [r.seq for r in one.collect()] == [2] and {r.entity for r in stored.collect()} == {"scores", "courses", ""}
    assert "PartitionFilters: [kind" in one._jdf.queryExecution().toString()
