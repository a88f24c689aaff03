"""Repeated passages against a plain search over all windows. The texts are made up for the tests."""

from __future__ import annotations

import random
import re

from registrar.llm.window_dedup import drop_repeated_windows

COLUMNS = "doc_id long, text string, n_words string"


def plain(rows, n):
    words = [(d, re.findall("[^\x20\x09-\x0D]+", t or "")) for d, t, _ in rows]
    first = {}
    for d, w in words:
        for i in range(len(w) - n + 1) if d is not None else ():
            window = tuple(w[i:i + n])
            first[window] = min(d, first.get(window, d))
    made = []
    for d, w in words:
        gone = {j for i in range(len(w) - n + 1) if d is not None and first[tuple(w[i:i + n])] < d
                for j in range(i, i + n)}
        edges = [i for i in range(len(w) + 1) if (i in gone) != (i - 1 in gone)]
        made.append((d, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone),
                     list(zip(edges[::2], edges[1::2]))))
    return sorted(made, key=str)


def found(spark, rows, n):
    cut = drop_repeated_windows(spark.createDataFrame(rows, COLUMNS), n=n)
    assert cut.columns == ["doc_id", "text", "n_words", "n_removed", "removed"]
    return sorted(((*r[:4], [tuple(s) for s in r[4]]) for r in cut.collect()), key=str)


def test_equals_a_plain_search(spark):
    rnd = random.Random(3)
    passages = [[rnd.choice(["an", "An", "đi", "x", "mưa,"]) for _ in range(rnd.randint(3, 30))] for _ in range(12)]
    rows = []
    for d in range(300):
        words = [w for _ in range(rnd.randint(0, 5)) for w in [str(rnd.random()), *rnd.choice(passages)]]
        rows.append((rnd.randint(-5, 5) * 10**12 + d, "".join(w + rnd.choice([" ", "\n", "\t \r"]) for w in words), "kept"))
    rows += [rows[0], (None, rows[1][1], None), (None, rows[1][1], None), (7, None, None), (8, "", None), (9, " \n", None)]
    for n in (1, 4, 13):
        assert found(spark, rows, n) == plain(rows, n)


def test_long_texts_and_an_empty_table(spark):
    rows = [(2, "a b c " * 300_000, ""), (1, "x " + "a b c " * 5, "")]
    assert found(spark, rows, 13) == plain(rows, 13)
    assert found(spark, [], 13) == []
