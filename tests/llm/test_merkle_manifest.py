"""Manifest and proofs against a plain tree of hashes. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from registrar.llm import merkle_manifest
from registrar.llm.merkle_manifest import build_manifest, check_rows

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, place string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def tree(digests):
    """The top digest, and for each leaf the siblings before and after it on its way up."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, path in enumerate(paths):
            run = at[i] // 8 * 8
            path.append(("".join(digests[run:at[i]]), "".join(digests[at[i] + 1:run + 8])))
            at[i] //= 8
        digests = [sha(*digests[i:i + 8]) for i in range(0, len(digests), 8)]
    return digests[0], paths


def plain(rows, copy):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf(r) for r in groups[g]]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    held, made = {}, []
    for row in copy:
        held[row[0]] = min(leaf(row), held.get(row[0], "g"))
    for g, above in zip(names, upper):
        for row, path in zip(groups[g], trees[g][1]):
            folded = held.get(row[0])
            for before, after in path + above:
                folded = folded and sha(before, folded, after)
            made.append((row[0], leaf(row), trees[g][0], root, sha(*[b + a for b, a in path + above]), folded, folded == root))
    return sorted(made, key=str)


@pytest.mark.parametrize("n, groups", [(1, 1), (9, 1), (500, 11)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, n, groups):
    monkeypatch.setattr(merkle_manifest, "BLOCK", 64)
    rows = [(i, None if i % groups == 1 else f"l{i % groups * (i % 3)}é", None if i % 7 == 0 else f"Text {i}", "x") for i in range(n)]
    copy = [(i, g, t and t.replace("3", "4"), p) for i, g, t, p in rows if i % 10 != 5] + [(-1, "new", "row", None)]
    limit = spark.conf.get(merkle_manifest.ROW_LIMIT, None)
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), "doc_id", "lang", COLUMNS)
    found = check_rows(manifest, spark.createDataFrame(copy, SCHEMA), "doc_id", COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, copy)
    assert spark.conf.get(merkle_manifest.ROW_LIMIT, None) == limit


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a", "x", ""), (1, "a", "x", ""), (2, "a", "y", "")]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", COLUMNS)
    found = check_rows(manifest, spark.createDataFrame(rows, SCHEMA), "doc_id", COLUMNS)
    assert sorted(map(tuple, found.collect()), key=str) == plain(rows, rows)
    none = spark.createDataFrame([], SCHEMA)
    assert check_rows(build_manifest(none, "doc_id", "lang", COLUMNS), none, "doc_id", COLUMNS).count() == 0
