"""Repair of chats whose turns do not alternate: the cheapest edits that restore the order of roles.

A repaired chat is empty, or has an optional system turn and then pairs of a user and an assistant
turn. Turns become letters, and the letters are aligned with the repaired order of every length that
can still be cheapest (Wagner-Fischer). The best cost so far bounds how far an alignment may stray
from the diagonal (Ukkonen), and of equally cheap ones the least audit wins.

Chats are sorted over all partitions and cut into segments of at most ``SEGMENT`` turns. A segment is
aligned for each role that may be due at its start and end, and the segments of a chat are chained by
these. So time grows with the number of turns, and a very long chat is dealt over many tasks; only its
letters and its audit, one character a turn, meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.llm.storage import save

BLANKS = " \t\n\x0b\x0c\r"
SEGMENT = 64
DELETE, INSERT, REROLE, CUT = 3, 2, 2, 1

# Where a chat stands between two turns: nothing yet; after the system turn; an assistant turn is
# due; a user turn is due or the chat ends.
NEW, SYSTEM, ASSISTANT_DUE, WHOLE = range(4)
AFTER = {"s": SYSTEM, "u": ASSISTANT_DUE, "a": WHOLE}
#: Edits that complete a chat at its end, and their cost.
CLOSING = {NEW: ("", 0), SYSTEM: ("II", 2 * INSERT), ASSISTANT_DUE: ("I", INSERT), WHOLE: ("", 0)}

# A turn's letter: s, u, a or x by the initial of its role; upper case if its text is cut off; a
# digit if the turn is blank or repeated and has to go.
INITIALS, CUT_OFF, GONE = "suax", "SUAX", "1234"


class _Work(NamedTuple):
    """Turns before each place that may stay, and the least cost of any alignment."""

    stay: list[int]
    least: int


def _measure(turns: str) -> _Work:
    stay = [0]
    for t in turns:
        stay.append(stay[-1] + (t not in GONE))
    gone = len(turns) - stay[-1]
    return _Work(stay, DELETE * gone + CUT * sum(t in CUT_OFF for t in turns))


def _align(turns: str, target: str, work: _Work, limit: int) -> tuple[int, str] | None:
    """Cost and least audit of the edits that turn ``turns`` into ``target`` for at most ``limit``.
    None of them is an insertion after the last turn: those come before the next segment's first."""
    n, m, never = len(turns), len(target), limit + 1
    off = m - work.stay[n]
    # each step off the diagonal costs 2 at least, and has to be made good by the end
    spare = (limit - work.least) // 2 - abs(off)
    if spare < 0:
        return None
    low, high = min(0, off) - spare // 2, max(0, off) + spare // 2
    rows: list[dict[int, int]] = [{} for _ in range(n)] + [{m: 0}]
    for i in range(n - 1, -1, -1):
        t, below, here = turns[i], rows[i + 1], rows[i]
        initial = t.lower()
        extra = CUT if t in CUT_OFF else 0
        for j in range(min(m, work.stay[i] + high), max(0, work.stay[i] + low) - 1, -1):
            best = below.get(j, never) + DELETE
            if j < m:
                if target[j] != "s":
                    best = min(best, here.get(j + 1, never) + INSERT)
                if t not in GONE and (initial == target[j] or target[j] != "s"):
                    change = 0 if initial == target[j] else REROLE
                    best = min(best, below.get(j + 1, never) + change + extra)
            if best <= limit:
                here[j] = best
    if 0 not in rows[0]:
        return None
    audit, i, j, left = [], 0, 0, rows[0][0]
    while i < n:
        if rows[i + 1].get(j, never) + DELETE == left:
            edit, i, left = "D", i + 1, left - DELETE
        elif j < m and target[j] != "s" and rows[i].get(j + 1, never) + INSERT == left:
            edit, j, left = "I", j + 1, left - INSERT
        else:
            edit = "K" if turns[i].lower() == target[j] else "R"
            i, j = i + 1, j + 1
            left = rows[i][j]
        audit.append(edit)
    return rows[0][0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def align_segment(turns: str, start: int) -> dict[int, tuple[int, str]]:
    """For each standing that a segment can end in, the cost and least audit of getting there."""
    work, n, best = _measure(turns), len(turns), {}
    stay = work.stay[n]
    systems = [i for i, t in enumerate(turns) if t in "sS"] if start == NEW else []
    for length in sorted(range(stay + n + 1), key=lambda m: abs(m - stay)):
        order = ("au" if start == ASSISTANT_DUE else "ua") * (length // 2 + 1)
        targets = [order[:length]]
        if length and systems and (length == 1 or systems[0] < n - 1):
            targets.append("s" + order[:length - 1])
        for target in targets:
            end = AFTER[target[-1]] if target else start
            limit = best[end][0] if end in best else work.least + DELETE * stay + INSERT * length
            found = _align(turns, target, work, limit)
            if found and (end not in best or found < best[end]):
                best[end] = found
    return best


def align_chat(segments: list[str]) -> tuple[int, list[str]]:
    """Cost and least audit of repairing a chat; the audit is cut like the chat."""
    # standing: cost, place of its audit so far among those of the other standings, and that audit
    paths = {NEW: (0, 0, None)}
    for turns in segments:
        found: dict[int, tuple] = {}
        for start, (cost, place, audits) in paths.items():
            for end, (more, audit) in align_segment(turns, start).items():
                path = (cost + more, place, audit, audits)
                if end not in found or path[:3] < found[end][:3]:
                    found[end] = path
        ranks = {key: i for i, key in enumerate(sorted({p[1:3] for p in found.values()}))}
        paths = {end: (p[0], ranks[p[1:3]], (p[2], p[3])) for end, p in found.items()}
    cost, _, closing, audits = min((cost + CLOSING[end][1], place, CLOSING[end][0], audits)
                                   for end, (cost, place, audits) in paths.items())
    parts = []
    while audits:
        parts.append(audits[0])
        audits = audits[1]
    parts.reverse()
    parts[-1] += closing
    return cost, parts


def _edits(segments: list[dict], audits: list[str]) -> Iterator[dict]:
    """One entry for each turn of the repaired chat: its place, the row that it comes from, its edit
    and its new role."""
    due, step = "user", 0
    for segment, audit in zip(segments, audits):
        row = 0
        for edit in audit:
            if edit != "D":
                turn = segment["turns"][row].lower() if edit == "K" else due[0]
                yield {"step": step, "pos": None if edit == "I" else segment["first"] + row, "edit": edit,
                       "new_role": None if edit == "K" else due}
                due, step = "assistant" if turn == "u" else "user", step + 1
            row += edit != "I"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = {"su", "ua", "au"}
    for batch in batches:
        made = []
        for chat, segments in zip(batch.column("conv_id"), batch.column("segments").to_pylist()):
            segments.sort(key=lambda s: s["first"])
            roles = "".join(s["turns"] for s in segments).lower().translate(str.maketrans(GONE, INITIALS))
            cost, audits = align_chat([s["turns"] for s in segments])
            made.append({"conv_id": chat.as_py(), "cost": cost, "audit": "".join(audits),
                         "illegal": sum(roles[i:i + 2] not in pairs for i in range(len(roles) - 1)),
                         "edits": list(_edits(segments, audits))})
        yield pa.RecordBatch.from_pylist(made, _REPAIRED)


_REPAIRED = pa.schema([
    ("conv_id", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
    ("edits", pa.list_(pa.struct([("step", pa.int64()), ("pos", pa.int64()), ("edit", pa.string()),
                                  ("new_role", pa.string())])))])
_REPAIRED_DDL = ("conv_id long, illegal long, cost long, audit string, "
                 "edits array<struct<step:long,pos:long,edit:string,new_role:string>>")


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns with ``pos``, which grows in the order of chats and turns. Turns of the same number are
    ordered by role and text."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
                        F.xxhash64(F.monotonically_increasing_id()).alias("spread"))
    # the last key deals out copies of one turn
    rows = rows.orderBy("conv_id", "turn", "role", "text", "spread").drop("spread")
    return save(rows.withColumn("pos", F.monotonically_increasing_id()), "turns")


def _with_faults(rows: DataFrame) -> DataFrame:
    """(conv_id, turn, pos, fault, letter) for turns in order; a turn has its first fault only."""
    bare = F.rtrim(F.col("text"), F.lit(BLANKS))
    rows = rows.select("conv_id", "turn", "pos", (bare == "").alias("blank"),
                       F.right(bare, F.lit(1)).isin(".", "!", "?").alias("ended"),
                       F.left("role", F.lit(1)).alias("initial"),
                       F.xxhash64("role", "text").alias("key1"), F.xxhash64("text", "role").alias("key2"))
    first = (rows.where("NOT blank").groupBy("conv_id", "key1", "key2")
             .agg(F.min("pos").alias("seen"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    # written first, so that the join can split a turn that is repeated very often
    first = save(first, "repeated").toDF("chat", "seen1", "seen2", "seen")
    fault = F.expr("CASE WHEN blank THEN 'blank' WHEN pos > seen THEN 'duplicate' WHEN NOT ended THEN 'truncated' END")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = (F.when(F.col("fault").isNull(), initial)
              .when(F.col("fault") == "truncated", F.translate(initial, INITIALS, CUT_OFF))
              .otherwise(F.translate(initial, INITIALS, GONE)))
    return (rows.join(first, F.expr("conv_id <=> chat AND key1 = seen1 AND key2 = seen2"), "left")
            .withColumn("fault", fault).select("conv_id", "turn", "pos", "fault", letter.alias("letter")))


def repair_chats(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report of each chat in ``turns`` (conv_id, turn, role, text), and the turns of the repaired chats.

    Turns are taken by ``turn``, null first, and those of one number by role and text. Each turn counts
    for its first fault: ``blank``; ``duplicate``, role and text having come before in the chat; or
    ``truncated``, not ending in one of ``.!?``. The report also has ``gaps`` (turn numbers missing
    between the least and the largest), ``illegal`` (neighbours whose roles do not follow each other),
    and the cost and audit of the repair. The audit has one letter for each edit: K keeps a turn (free),
    R gives it the role that is due (2), D deletes it (3; blank and repeated ones have to go), and I
    inserts an empty user or assistant turn (2). A truncated turn that stays costs 1 more. Of equally
    cheap repairs, the one with the least audit is taken.

    Repaired turns have conv_id, step (from 0), edit, role and text. A null text is blank, and a null role
    is one that has to change. Turns without a conv_id are one chat. Other columns are ignored, and an
    empty table gives two empty ones.
    """
    rows = _in_order(turns)
    faults = save(_with_faults(rows), "faults")
    segments = (faults.groupBy("conv_id", F.expr(f"pos div {SEGMENT}").alias("segment"))
                .agg(F.min("pos").alias("first"), F.array_sort(F.collect_list(F.struct("pos", "letter"))).alias("turns"))
                .select("conv_id", "first", F.array_join("turns.letter", "").alias("turns")))
    chats = segments.groupBy("conv_id").agg(F.collect_list(F.struct("first", "turns")).alias("segments"))
    repaired = save(chats.mapInArrow(_repair, _REPAIRED_DDL), "repaired")
    counts = faults.groupBy(F.col("conv_id").alias("chat")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = repaired.join(counts, F.expr("conv_id <=> chat")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    edits = repaired.select("conv_id", F.inline("edits"))
    texts = rows.select(F.col("pos").alias("row"), F.col("role").alias("old_role"), "text")
    left = edits.join(texts, F.col("pos") == F.col("row"), "left").select(
        "conv_id", "step", "edit", F.coalesce("new_role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return report, left
