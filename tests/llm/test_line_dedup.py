"""Repeated lines against a plain search. The texts are made up for the tests."""

from __future__ import annotations

import random
import time

from registrar.llm.line_dedup import drop_repeated_lines
from registrar.llm.piece_sampling import default_model, encode_pieces, read_vocabulary

BLANKS = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_equals_a_plain_search(spark):
    rnd = random.Random(4)
    common = [f"{c} line that many documents {'É' * 30} share, {i}" for i, c in enumerate("AaBÉé")] + ["short", "", "x" * 40]
    rows = []
    for d in rnd.sample(range(10**6), 120):
        lines = [rnd.choice([*common, str(rnd.random()) * 4]) for _ in range(rnd.randint(0, 8))]
        rows.append((d, "\n".join(rnd.choice(["", " ", "\r"]) + x + rnd.choice(["", "\t"]) for x in lines), f"{d}"))
    rows += [(-1, None, None), (-2, "", None)]
    keys = {}
    for d, text, _ in rows:
        for line in (text or "").split("\n"):
            keys.setdefault(line.strip(BLANKS).translate(LOWER), set()).add(d)
    want = []
    for d, text, other in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(BLANKS).translate(LOWER)) < 40 or len(keys[k]) < 5 or max(keys[k]) == d]
        want.append((d, "\n".join(kept), other, len(lines), len(lines) - len(kept)))
    # the other column has the name of a helper in the join
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone string"))
    assert found.columns == ["doc_id", "text", "gone", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_a_text_of_very_many_lines(spark):
    line = "a line of more than forty characters in all documents"
    rows = [(d, "\n".join([line, *map(str, range(100_000))])) for d in range(5)]
    table = spark.createDataFrame(rows, "id long, text string")
    start = time.monotonic()
    found = drop_repeated_lines(table.withColumnRenamed("id", "doc_id")).collect()
    assert time.monotonic() - start < 60
    assert sorted((r.doc_id, r.n_dropped, len(r.text)) for r in found) == [
        (d, int(d < 4), len(rows[0][1]) - (d < 4) * (len(line) + 1)) for d in range(5)]


def test_sampled_pieces_keep_a_column_named_seed(spark):
    docs = spark.createDataFrame([(1, "some text", "mine")], "doc_id long, text string, seed string")
    plain, found = (encode_pieces(d, read_vocabulary(default_model())).first() for d in (docs.drop("seed"), docs))
    assert found.seed == "mine" and found.pieces == plain.pieces
