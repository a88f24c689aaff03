"""Search for passages of benchmark questions and answers in whole documents.

Every window of consecutive words of the benchmark items goes into one Aho-Corasick automaton,
and each text is scanned once for all of them. Matches are mapped back to words and characters
of the original text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import tokens
from registrar.llm.storage import save

#: Bytes of benchmark text in one automaton. A larger benchmark is scanned for in several
#: parts, one after the other, so that no task holds more than this at once.
PART_BYTES = 4_000_000

_NORMAL = bytes(ord(" ") if not tokens.LETTERS[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words: runs of ASCII letters, digits and all characters beyond ASCII; ``A-Z`` lower-cased."""
    return (text or "").encode().translate(_NORMAL).split()


def _line(words: list[bytes]) -> str:
    """The words with one space around each, one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@functools.lru_cache(maxsize=1)
def _automaton(items: tuple, window: int) -> ahocorasick.Automaton:
    """Values are (words of the window, ids of its items)."""
    found: dict[str, tuple[int, set]] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            part = words[i:i + window]
            found.setdefault(_line(part), (len(part), set()))[1].add(item)
    made = ahocorasick.Automaton()
    for line, value in found.items():
        made.add_word(line, value)
    if found:
        made.make_automaton()
    return made


def find_passages(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, set, list[tuple[int, int]]]:
    """(number of words, items found, merged ranges of words that matches cover)."""
    words = words_of(text)
    line = _line(words)
    matches = list(automaton.iter(line)) if len(automaton) and words else []
    if not matches:
        return len(words), set(), []
    spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in matches])
    ranges = sorted((int(end) - size, int(end)) for end, (_, (size, _)) in zip(ends, matches))
    return len(words), set().union(*(items for _, (_, items) in matches)), merge_ranges(ranges)


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, with those that overlap or touch made into one."""
    merged: list[tuple[int, int]] = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _characters(text: str, ranges: list[tuple[int, int]]) -> list[dict]:
    """The word ranges with the character offsets of their first and last word."""
    words = tokens.find_words(pa.array([text]), tokens.LETTERS)
    place = np.cumsum((words.data & 0xC0) != 0x80)
    return [{"first_word": a, "end_word": b, "start": int(place[words.starts[a]]) - 1,
             "end": int(place[words.ends[b - 1] - 1])} for a, b in ranges]


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Per document: the id, n_words, items (ids of benchmark items with a window in the text)
    and spans (merged matches: word range and character offsets in the original text).

    A window is ``window`` consecutive words of an item; an item of fewer words, but not none, is
    one window. Null and wordless texts have no words and no spans; such items match nothing, and
    neither do items without an id. Repeated items count once. One row comes back per input row.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    items = items.where("item IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    found = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<long>").alias("items"),
        F.lit(None).cast("array<struct<first_word:int,end_word:int,start:int,end:int>>").alias("spans"))
    schema = found.schema

    def scan(part: tuple):
        sent = documents.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(sent.value, window)
            for block in tokens.blocks(batches, "text"):
                rows = {"n_words": [], "items": [], "spans": []}
                for text, old_items, old_spans in zip(*(block.column(c).to_pylist() for c in ("text", "items", "spans"))):
                    count, items, ranges = find_passages(text, automaton)
                    if old_spans and ranges:
                        ranges = merge_ranges(sorted(ranges + [(s["first_word"], s["end_word"]) for s in old_spans]))
                    rows["n_words"].append(count)
                    rows["items"].append(sorted(items.union(old_items or ())))
                    rows["spans"].append(_characters(text, ranges) if ranges else old_spans or [])
                yield pa.RecordBatch.from_arrays(
                    [block.column("id"), block.column("text"),
                     *(pa.array(rows[c], block.schema.field(c).type) for c in rows)], block.schema.names)

        return run

    for k in range(parts):
        if k:
            found = save(found, "scanned")  # the next part is scanned for in jobs of its own
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).distinct()
        found = found.mapInArrow(scan(tuple(sorted(tuple(r) for r in part.collect()))), schema)
    return found.withColumnRenamed("id", id_col).drop("text")


def hit_words() -> Column:
    """Number of words inside the spans that ``find_contamination`` returns."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])


def contaminated() -> Column:
    """True where benchmark passages make up at least a twentieth of the words."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Share of benchmark passages in each of ``documents``, with a digest of the items found."""
    found = find_contamination(spark.read.parquet(f"{source}/documents.parquet"),
                               spark.read.parquet(f"{source}/benchmark.parquet"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))
