"""Each operator against a plain version of its rule, on small rows made up for the tests."""

import itertools
import json
import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from registrar.llm import (backoff_scores, decontamination, embedding_dedup, line_dedup, ngram_join, piece_sampling,
                           quality, sharding, storage, tokens, tool_calls, toxicity)
from registrar.llm.components import connected_components

WORDS = "the river runs over old stones while many quiet birds watch from a high green bank today".split()
SCHEMA = "doc_id long, text string, grams string, path string"  # extra columns with names used inside


def made_up_texts():
    """Random sentences, near and exact copies, repeated rows, and odd texts."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(3, 60))) for _ in range(40)]
    base = [f"w{i}" for i in range(120)]
    for i in range(12):
        texts.append(" ".join(base[:i * 9] + [f"Changed{i}"] + base[i * 9 + 1:]))
    texts += [texts[0], texts[0].upper(), None, "", " \n\t ", "one", "ONE", "é" * 9, "x" * 5000, " ".join(WORDS * 400)]
    rows = [(i, t, "g", "p") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (None, texts[0], "g", "p"), (None, None, None, None)]


def groups(ids, links):
    parent = {i: i for i in ids}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


def same(found, expected):
    assert sorted(map(str, (tuple(r) for r in found))) == sorted(map(str, expected))


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(90, 50), (70, 90), (5, 5), (None, 7)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 70: 50, 90: 50}


def test_near_duplicate_texts(spark):
    rows = made_up_texts()

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(r[1]) for r in rows]
    links = [(rows[i][0], rows[j][0]) for i, j in itertools.combinations(range(len(rows)), 2)
             if None not in (rows[i][0], rows[j][0]) and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    part = groups({r[0] for r in rows}, links)
    docs = spark.createDataFrame(rows, SCHEMA)
    same(ngram_join.near_duplicate_groups(docs, n=4, percent=85).collect(),
         [(r[0], len(s), part[r[0]]) for r, s in zip(rows, sets)])
    assert ngram_join.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    rows = [(i, (centres[i % 6] + rng.normal(size=20) * 0.35).tolist()) for i in range(150)]
    rows += [(200, rows[0][1]), (201, [2 * x for x in rows[0][1]]), (202, None), (203, [0.0] * 20), (204, [None] * 20),
             (205, [float("nan")] * 20), (206, []), (207, [1.0, 2.0]), rows[5]]
    sound = [i for i, r in enumerate(rows) if r[1] and len(r[1]) == 20 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    units = np.array([rows[i][1] for i in sound])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.9
    np.fill_diagonal(near, False)
    count = dict(zip(sound, near.sum(axis=1).tolist()))
    part = groups({r[0] for r in rows}, [(rows[sound[a]][0], rows[sound[b]][0]) for a, b in zip(*np.nonzero(near))])
    # the repeated row is one vector with its copy: both name the same id
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    same(found.select("vec_id", "n_links", "component_id").collect(),
         [(r[0], count.get(i, 0), part[r[0]]) for i, r in enumerate(rows)])


def test_vectors_are_compared_across_blocks_without_being_sent(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    plans = []

    def save(df, label, **options):
        if df.columns == ["id", "links", "other"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return storage.save(df, label, **options)

    monkeypatch.setattr(embedding_dedup, "save", save)
    vectors = np.random.default_rng(5).normal(size=(200, 30)).astype(np.float32)
    vectors[100:] = vectors[:100] + vectors[100:] * np.float32(0.45)
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>"))
    units = vectors.astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = np.triu(units @ units.T >= 0.9, 1)
    part = groups(set(range(200)), list(zip(*(x.tolist() for x in np.nonzero(near)))))
    assert 20 < near.sum() < 200
    same(found.select("vec_id", "n_links", "component_id").collect(),
         [(i, int(near[i].sum() + near[:, i].sum()), part[i]) for i in range(200)])
    assert len(plans) == 1 and "Exchange" not in plans[0]
    assert embedding_dedup.near_duplicate_vectors(found.selectExpr("vec_id", "array(1f) AS embedding").limit(0)).count() == 0


def test_repeated_lines_match_sql(spark):
    line = "This line of more than forty characters repeats, É too"
    texts = [f"start {i}\n  {line if i % 2 else line.replace('T', 't')}\t\nend\n{line}" for i in range(6)]
    texts += [None, "", "\n\n", "short\n" * 9, line.replace("É", "é"), "a" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_dedup.drop_repeated_lines(docs).toPandas()
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = {r[0]: r[1:3] for r in con.execute(line_dedup.REPEATED_LINES_SQL).fetchall()}
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in found.itertuples()} == expected
    assert found.set_index("doc_id").text[0] == "start 0\nend" and found.set_index("doc_id").text[5] == texts[5]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_benchmark_passages(spark):
    item = " ".join(f"Word{i}" for i in range(20))
    docs = [(1, "So: É " + item[6:].replace(" ", ", ") + "! end"), (2, "word1 word2"), (3, None), (4, "a tiny; QUESTION here")]
    found = decontamination.find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, item), (7, item), (8, "tiny question"), (9, ""), (None, "so")], "item_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert rows[1]["items"] == [7] and rows[1].n_words == 22
    assert [(s.first_word, s.end_word) for s in rows[1].spans] == [(2, 21)]
    assert docs[0][1][rows[1].spans[0].start:rows[1].spans[0].end] == item[6:].replace(" ", ", ")
    assert rows[2]["items"] == [] and rows[3].n_words == 0
    assert docs[3][1][rows[4].spans[0].start:rows[4].spans[0].end] == "tiny; QUESTION"


@pytest.mark.parametrize("order", [1, 3])
def test_backoff_scores(spark, order, monkeypatch):
    monkeypatch.setattr(backoff_scores, "BLOCK_TEXT_BYTES", 2000)
    rows = made_up_texts()
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(r[1])) for r in rows]
    own = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in words]
    total = sum(own, Counter())
    expected = []
    for row, w, mine in zip(rows, words, own):
        score = 0.0
        for i in range(len(w)):
            factor = 1.0
            for n in range(order, 1, -1):
                gram = tuple(w[i - n + 1:i + 1]) if i >= n - 1 else None
                if gram and total[gram] > mine[gram]:
                    score += math.log(factor * (total[gram] - mine[gram]) / (total[gram[:-1]] - mine[gram[:-1]]))
                    break
                factor *= 0.4
            else:
                known = total[(w[i],)] - mine[(w[i],)]
                score += math.log(factor * max(known, 0.5) / max(1, sum(map(len, words)) - len(w)))
        expected.append((row[0], len(w), f"{score:.4f}" if w else None))
    found = backoff_scores.score_by_backoff(spark.createDataFrame(rows, SCHEMA), order=order).collect()
    same([(r.doc_id, r.n_words, None if r.log_score is None else f"{r.log_score:.4f}") for r in found], expected)


def test_document_scores_tell_unknown_phrases_of_known_pairs(spark, tmp_path):
    texts = ["old stones watch", "old stones rest", "birds stones watch"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    scores = {r.doc_id: r.log_score for r in backoff_scores.document_scores(spark, str(tmp_path)).collect()}
    # both pairs of the first text are known, but no other text holds its three words in a row
    assert scores[0] == pytest.approx(math.log(0.4 * 0.4 * 1 / 6) + math.log(0.4 * 1 / 1) + math.log(0.4 * 1 / 2))


def test_shards_fit_their_limit(spark):
    rows = made_up_texts() + [(9, "same" * 50, "g", "p")] * 60
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), max_bytes=3000).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard").n_bytes.agg(["sum", "size"])
    assert ((sizes["sum"] <= 3000) | (sizes["size"] == 1)).all()
    shards = sorted(sizes.index)
    assert not any(b.startswith(a) for a, b in zip(shards, shards[1:]))


def test_written_shards_hold_the_whole_rows(spark, tmp_path):
    rows = made_up_texts() + [(9, "same" * 50, "g", "p")] * 60
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("grams", "shard")
    found = sharding.write_shards(docs, max_bytes=3000).toPandas()
    written = []
    for path, part in found.groupby("shard_path"):
        shard = spark.read.parquet(path)
        assert shard.columns == docs.columns and len(shard.inputFiles()) == 1
        held = shard.collect()
        assert len(held) == len(part) == part.shard_rows.iloc[0]
        assert sum(len((r.text or "").encode()) for r in held) == part.shard_bytes.iloc[0]
        written += held
    assert found.shard_path.nunique() > 5
    same(written, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    (path,) = {r.shard_path for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    same(spark.read.parquet(path).collect(), rows)
    assert sharding.write_shards(docs.limit(0)).count() == 0


def test_pieces_decode_to_the_text(spark):
    vocabulary = piece_sampling.read_vocabulary(piece_sampling.default_model())
    rows = made_up_texts() + [(900, "日本 ▁ mark 🎉\n\n  two  spaces ", "g", "p"), (901, " ", "g", "p")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = piece_sampling.decode_pieces(piece_sampling.encode_pieces(docs, vocabulary), vocabulary).collect()
    assert len(found) == len(rows) and all(r.text == r.decoded for r in found)
    again = piece_sampling.encode_pieces(docs.repartition(5), vocabulary).collect()
    same([(r.doc_id, r.pieces) for r in again], [(r.doc_id, r.pieces) for r in found])


def test_pieces_span_any_place_of_a_long_word(spark):
    vocabulary = piece_sampling.read_vocabulary(piece_sampling.default_model())
    word = "international" * 400
    docs = spark.createDataFrame([(i, word) for i in range(60)], "doc_id long, text string")
    found = piece_sampling.decode_pieces(piece_sampling.encode_pieces(docs, vocabulary), vocabulary).collect()
    assert all(r.decoded == word for r in found)
    borders = Counter(b for r in found for b in itertools.accumulate(len(vocabulary.pieces[i]) for i in r.pieces))
    # no distance from the start makes a place a border in every sample
    for step in (32, 48, 64):
        assert any(borders[b] < 60 for b in range(step, len(word), step))


def test_pipeline_judges_each_row_by_its_own_passages(spark, tmp_path):
    spark.createDataFrame([(1, "tiny question")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "a tiny question"), (None, "old stones"), (5, "tiny question here"), (5, "quiet birds"), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert found.columns == docs.columns
    same(found.collect(), [rows[1], rows[3], rows[4]])


def test_pipeline_tells_texts_that_do_not_decode(spark, monkeypatch):
    encode = piece_sampling.encode_pieces

    def damaged(docs, vocabulary):  # made up for the test: the second text loses its last piece
        return encode(docs, vocabulary).withColumn(
            "pieces", F.expr("IF(doc_id = 2, slice(pieces, 1, size(pieces) - 1), pieces)"))

    monkeypatch.setattr(piece_sampling, "encode_pieces", damaged)
    docs = spark.createDataFrame([(1, "old stones"), (2, "quiet birds"), (3, None)], "doc_id long, text string")
    found = corpus_pipeline.cut_into_pieces(spark, docs, "")
    assert {r.doc_id: r.lossless for r in found.collect()} == {1: True, 2: False, 3: True}


def test_classifiers_tell_made_up_labels():
    rng = random.Random(1)
    plain = [". ".join(" ".join(rng.choices(WORDS, k=8)) for _ in range(4)) + "\n" + " ".join(WORDS) for _ in range(200)]
    junk = [t + "\n" + "$$$ ### | " * 20 for t in plain]
    rude = [t + " blockhead " + t for t in plain]
    texts = lambda a, b: pa.array(a + b)
    labels = np.array([1] * 150 + [0] * 150)
    for module, good, bad in ((quality, plain, junk), (toxicity, rude, plain)):
        model = module.train(texts(good[:150], bad[:150]), labels)
        assert (model.scores(pa.array(good[150:])) >= 0.5).mean() > 0.95
        assert (model.scores(pa.array(bad[150:])) < 0.5).mean() > 0.95
        assert np.isfinite(model.scores(pa.array([None, "", "\n\n", "x" * 9000]))).all()
        assert module.train(texts(good[:3], []), np.ones(3, int)).scores(pa.array(["a"]))[0] == 0.5


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # an invented conversation
    turns = [("c", 0, "user", "hi", None, None, None, None), ("c", 2, "assistant", None, "b", "add", '{"y": 2, "x":1}', ["a"]),
             ("c", 3, "assistant", None, "a", "add", '{"x":"one"}', None), ("c", 4, "tool", "3", "a", None, None, None),
             ("c", 1, "tool", "5", "b", None, None, None), ("c", 5, "tool", "?", "none", None, None, None),
             ("c", 6, "assistant", None, "d", "add", "no json", ["d"]), ("c", 7, "assistant", None, "b", "add", "{}", None)]
    wanted = [("add", "x", "integer", True), ("add", "y", "integer", True)]
    found = tool_calls.format_tool_calls(
        spark.createDataFrame(turns, "conv_id string, turn long, role string, text string, call_id string, tool string, "
                                     "arguments string, needs array<string>"),
        spark.createDataFrame(wanted, "tool string, name string, type string, required boolean")).collect()
    status = {r.turn: r.status for r in found}
    assert status == {0: "message", 1: "result", 2: "call", 3: "invalid", 4: "result", 5: "orphan", 6: "circular", 7: "repeated"}
    order = [r.turn for r in sorted(found, key=lambda r: (r.after, r.level, r.turn)) if r.turn in (1, 2, 3, 4)]
    assert order == [3, 4, 2, 1]
    lines = {r.turn: r.line for r in found}
    assert lines[2].startswith('{"arguments":{"x":1,"y":2},"call_id":"b"')
    assert json.loads(lines[3])["errors"] == ["missing y", "x is not of type integer"]


def test_long_columns_hash_like_short_ones():
    column = pa.array(["One two", None, "two ONE " * 200_000])
    words = tokens.find_words(column)
    hashes = tokens.span_hashes(words.data, words.starts, words.ends)
    assert hashes.size == 400_002 and len(set(hashes.tolist())) == 2
