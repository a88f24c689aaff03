"""Whole results of the corpus queries against plain versions, on small rows made up for the tests."""

import hashlib
import random
import re
import zlib

import pytest

from registrar.llm import decontamination, quality, sharding, tool_calls, toxicity

WORDS = "the river runs over old stones while many quiet birds watch from a high green bank today".split()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def passages(docs, items, window=13):
    """Every document against every item, word by word."""
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            held = words(passage)
            size = min(window, len(held))
            for i in range(len(held) - size + 1 if held else 0):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == held[i:i + size]:
                        hit.update(range(j, j + size))
                        found.add(item)
        names = ",".join(sorted(map(str, found)))
        yield (doc_id, len(own), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(),
               len(hit) > 0 and 20 * len(hit) >= len(own))


@pytest.mark.parametrize("part_bytes", [4_000_000, 700])
def test_share_of_benchmark_passages(spark, tmp_path, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    rng = random.Random(3)
    items = [(i, " ".join(rng.choices(WORDS, k=rng.choice([3, 13, 14, 30])))) for i in range(9, 21)]
    items += [items[0], (40, None), (41, " ,. "), (42, "É"), (43, items[1][1])]
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 300)))) for i in range(30)]
    for i in range(30, 70):
        item = rng.choice(items[:12])[1].split()
        cut = item[rng.randint(0, 2):]
        docs.append((i, " ".join(rng.choices(WORDS, k=rng.choice([5, 290]))) + "; " + ", ".join(cut).upper() + "! é"))
    docs += [(70, None), (71, ""), (72, " \n"), docs[40]]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [tuple(r) for r in decontamination.contaminated_documents(spark, str(tmp_path)).collect()]
    expected = list(passages(docs, items))
    assert {r[5] for r in expected} == {True, False}
    assert sorted(found) == sorted(expected)


def test_only_buckets_over_the_limit_are_split(spark):
    rows = [(i, "x" * (i % 97)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = {r.shard: r.shard_bytes for r in sharding.assign_shards(docs, max_bytes=4000).collect()}
    assert len(shards) > 10 and max(shards.values()) <= 4000
    for name in shards:
        # the bucket that was split to make this shard did not fit
        parent = name[:-1]
        assert sum(size for other, size in shards.items() if other.startswith(parent)) > 4000
    assert sum(shards.values()) == sum(len(t) for _, t in rows)


@pytest.mark.parametrize("query, label, parts, rest", [(toxicity.document_toxicity, "toxic", 5, 0),
                                                       (quality.document_quality, "quality", 3, 1)])
def test_classifier_queries_learn_only_from_their_share(spark, tmp_path, query, label, parts, rest):
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(300):
        marked = i % 2
        odd = " you blockhead " if label == "toxic" else "\n$$$ ### |\n$$$ ### |"
        text = " ".join(rng.choices(WORDS, k=40))
        rows.append((i, text + odd * 3 if marked else text, "en", "web"))
        learned = zlib.crc32(str(i).encode()) % parts != rest
        right = marked if label == "toxic" else 1 - marked
        # labels that must not be used are wrong
        labels.append((i, right if learned else 1 - right, right if learned else 1 - right))
    rows += [(300, None, None, None), (301, "", None, None), rows[0]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = query(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for r in found:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % parts == rest)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    right = [r.predicted == (r.doc_id % 2 if label == "toxic" else 1 - r.doc_id % 2) for r in found if r.doc_id < 300]
    assert sum(right) / len(right) > 0.95


TURNS = ("conv_id string, turn long, role string, text string, call_id string, tool string, arguments string, "
         "needs array<string>")


def place_calls(turns):
    """{(conv_id, call_id): (after, level)} by following each call's needs; circular calls are left out."""
    calls = {(c, k): (t, n or []) for c, t, _, _, k, tool, _, n in turns if tool}
    answered = {}
    for c, t, _, _, k, tool, _, _ in turns:
        if not tool and k:
            answered[c, k] = max(t, answered.get((c, k), t))
    placed = {}
    while True:
        fresh = {}
        for key, (turn, needs) in calls.items():
            above = [(key[0], n) for n in needs]
            if key not in placed and all(n in placed for n in above):
                fresh[key] = (max([turn] + [max(placed[n][0], answered.get(n, 0)) for n in above]),
                              max([placed[n][1] + 2 for n in above], default=0))
        if not fresh:
            return placed
        placed |= fresh


def test_calls_are_placed_after_all_that_they_need(spark, monkeypatch):
    rng = random.Random(11)
    turns = []
    for conv in ("a", "b", None):
        for i in range(60):
            needs = rng.sample(range(60), k=rng.choice([0, 1, 1, 2])) if i % 20 == 0 else [
                rng.randrange(i) for _ in range(rng.choice([0, 1, 1, 2]))]
            turns.append((conv, rng.randrange(500), "assistant", None, f"k{i}", "t", "{}", [f"k{n}" for n in needs]))
            if rng.random() < 0.5:
                turns.append((conv, rng.randrange(900), "tool", "r", f"k{i}", None, None, None))
    # a chain of 100 calls, the first of which stands last; two calls in a circle
    turns += [("c", 500 - i, "assistant", None, f"k{i}", "t", "{}", [f"k{i - 1}"] if i else None) for i in range(100)]
    turns += [("d", i, "assistant", None, f"k{i}", "t", "{}", [f"k{1 - i}"]) for i in range(2)]
    passes = []
    shorten = tool_calls._past_single_waits
    monkeypatch.setattr(tool_calls, "_past_single_waits", lambda *a: passes.append(1) or shorten(*a))
    tools = spark.createDataFrame([("t", None, None, None)], "tool string, name string, type string, required boolean")
    found = tool_calls.format_tool_calls(spark.createDataFrame(turns, TURNS), tools).collect()
    placed = place_calls(turns)
    of_turn = {(c, t): k for c, t, _, _, k, tool, _, _ in turns if tool}
    got = {(r.conv_id, of_turn[r.conv_id, r.turn]): (r.after, r.level) for r in found if r.status == "call"}
    once = {(c, t) for c, t in of_turn if sum(x[0] == c and x[1] == t and bool(x[5]) for x in turns) == 1}
    keys = {(c, of_turn[c, t]) for c, t in once}
    assert {k: v for k, v in got.items() if k in keys} == {k: v for k, v in placed.items() if k in keys}
    assert {r.turn for r in found if r.conv_id == "d" and r.status == "circular"} == {0, 1}
    assert len(passes) < 20


def test_no_turns_give_no_lines(spark):
    tools = spark.createDataFrame([], "tool string, name string, type string, required boolean")
    assert tool_calls.format_tool_calls(spark.createDataFrame([], TURNS), tools).count() == 0
