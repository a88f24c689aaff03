"""Repair of chats against a plain search over all edits. All chats are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pytest

from registrar.llm import turn_repair
from registrar.llm.turn_repair import align_chat, repair_chats


def cheapest(turns):
    """Cost and least audit for turns as (initial, fault)."""
    @cache
    def rest(i, standing, inserted):
        ways = [(0, "")] if i == len(turns) and standing in ("new", "whole") else []
        if i < len(turns):
            initial, fault = turns[i]
            cost, audit = rest(i + 1, standing, 0)
            ways.append((cost + 3, "D" + audit))
            for role, before, after in (("s", ("new",), "system"), ("u", ("new", "system", "whole"), "asked"),
                                        ("a", ("asked",), "whole")):
                if fault not in ("blank", "duplicate") and standing in before and (role != "s" or initial == "s"):
                    cost, audit = rest(i + 1, after, 0)
                    edit = "K" if initial == role else "R"
                    ways.append((cost + 2 * (edit == "R") + (fault == "truncated"), edit + audit))
        if inserted < 3:
            cost, audit = rest(i, "whole" if standing == "asked" else "asked", inserted + 1)
            ways.append((cost + 2, "I" + audit))
        return min(ways, default=(10**9, ""))
    return rest(0, "new", 0)


def test_audits_are_the_cheapest_and_least():
    rnd = random.Random(11)
    for _ in range(3000):
        letters = "".join(rnd.choice("suuuaaaxSUAX1234") for _ in range(rnd.randint(1, 9)))
        width = rnd.randint(1, 9)
        cost, audits = align_chat([letters[i:i + width] for i in range(0, len(letters), width)])
        turns = [("suax"["1234".index(t)], "blank") if t in "1234" else (t.lower(), "truncated" if t.isupper() else None)
                 for t in letters]
        assert (cost, "".join(audits)) == cheapest(turns), letters


@pytest.mark.parametrize("segment", [2, 64])
def test_reports_and_repaired_turns(spark, monkeypatch, segment):
    monkeypatch.setattr(turn_repair, "SEGMENT", segment)
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "One?"), (2, "assistant", "Two."), (2, "assistant", "Two."), (9, "user", "Thr")],
        3: [(None, None, "Who?"), (None, "user", None), (4, "tool", " \t")],
        4: [(0, "assistant", "First.")],
        None: [(0, "user", "No number."), (1, "assistant", "None.")],
    }
    rows = [(c, *t, "x") for c, turns in chats.items() for t in turns]
    report, repaired = repair_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, pos string"))
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (7, 0, 1, 1, 1, 6, "KKDD"),
        3: (0, 2, 0, 0, 2, *cheapest([("x", None), ("u", "blank"), ("x", "blank")])),
        4: (0, 0, 0, 0, 0, 2, "IK"),
        None: (0, 0, 0, 0, 0, 0, "KK")}
    left = {}
    for r in sorted(repaired.collect(), key=lambda r: r.step):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert left[1] == [t[1:] for t in chats[1]] and left[None] == [t[1:] for t in chats[None]]
    assert left[2] == [("user", "One?"), ("assistant", "Two.")]
    assert left[4] == [("user", ""), ("assistant", "First.")]


def test_no_turns(spark):
    report, repaired = repair_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == 0
