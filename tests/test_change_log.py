"""The set-based change jobs against the one-at-a-time model in ``sequential.py``."""

from __future__ import annotations

import math

import pytest

from frames import make_changes, rows_of
from registrar.operators import changes as C
from registrar.plans.change_log import apply_change_log
from registrar.sources import read_table, read_tables
from sequential import apply_feed
from test_plans import plan_text

TABLES = ("students", "users", "semesters", "courses", "scores")


def _as_dicts(df):
    return {r["id"]: r.asDict() for r in df.collect()}


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def _compare_tables(expected, got, name):
    assert set(expected) == set(got), f"{name}: ids differ"
    for i, row in expected.items():
        for k, v in row.items():
            assert _same_value(v, got[i][k]), f"{name} id {i} column {k}: {v!r} != {got[i][k]!r}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_change_log_matches_one_at_a_time(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    t = read_tables(spark, src, TABLES)
    changes = read_table(spark, src, "changes")
    model = {n: _as_dicts(t[n]) for n in TABLES}
    feed = [r.asDict() for r in changes.collect()]
    expected = apply_feed(model, feed)

    res = apply_change_log(t["students"], t["users"], t["semesters"], t["courses"],
                           t["scores"], changes)
    got = {r["seq"]: (r["entity"], r["op"], r["target_id"], r["status"], r["new_id"])
           for r in res.outcomes.collect()}
    assert res.outcomes.count() == len(got)
    assert got == expected
    for n in TABLES:
        _compare_tables(model[n], _as_dicts(res.tables[n]), n)


@pytest.mark.parametrize("entity", ["scores", "students", "courses", "semesters"])
def test_change_outcomes_single_entity(spark, data_dir, entity):
    src = f"{data_dir}/odd"
    table = read_table(spark, src, entity)
    changes = read_table(spark, src, "changes")
    model = {entity: _as_dicts(table), "users": {}}
    feed = [r.asDict() for r in changes.collect()]
    expected = apply_feed(model, feed, entities=(entity,), cascade=False, accounts=False)
    res = C.apply_changes(table, changes, entity)
    got = {r["seq"]: (entity, r["op"], r["target_id"], r["status"], r["new_id"])
           for r in res.outcomes.collect()}
    assert got == expected
    _compare_tables(model[entity], _as_dicts(res.table), entity)


def test_outcomes_and_tables_share_the_stored_steps(spark, golden):
    changes = make_changes(spark, [(1, "scores", "update", 1, '{"student_id":2}'), (2, "students", "delete", 2, None),
                                   (3, "scores", "insert", None, '{"student_id":3}'), (4, "scores", "delete", 2, None),
                                   (5, "scores", "update", 3, '{"student_id":1}'), (6, "scores", "insert", None, "{}")])
    res = apply_change_log(*[golden[n] for n in ("students", "users", "semesters", "courses", "scores")], changes)
    assert rows_of(res.outcomes, ["seq", "status", "new_id"]) == [
        (1, 200, None), (2, 200, None), (3, 200, 5), (4, 200, None), (5, 404, None), (6, 500, None)]
    assert [r[0] for r in rows_of(res.tables["scores"])] == [4, 5]
    assert "Join" not in plan_text(res.outcomes)                # the joins behind them are not run again
