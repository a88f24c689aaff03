"""Sampled SentencePiece segmentations that can be repeated and decoded without loss.

All ways to cut a text into vocabulary pieces form a lattice. Forward filtering sums the weight
of all paths to each place, and backward sampling draws one path from the end to the start. The
random numbers depend only on the row's key and the place in the text, so the same row is cut in
the same way on every run, whatever the partitions.

No piece spans the border between a word and the space before the next, so the lattice is built
once for each distinct word of a block of texts, and its paths are drawn for all occurrences
together. The sums of a long word would fall below the smallest double, so each place keeps its own
power of two.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import tokens

SPACE = 32
#: Largest exponent of ``sharpness``: the weight of every piece then stays far above the smallest double.
MAX_SHARPNESS = 1.3


class Vocabulary(NamedTuple):
    """Pieces as bytes (a space for the mark of a word start), byte pieces by value, and the trie of
    all pieces: its moves (node, byte, next node), and the piece (-1 if none) and weight of each node."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    byte_weight: float
    moves: np.ndarray
    node_piece: np.ndarray
    node_weight: np.ndarray

    def table(self) -> np.ndarray:
        """Next trie node by ``256 * node + byte``, 0 where no piece goes on. Node 0 is dead, 1 the root."""
        made = np.zeros(256 * self.node_piece.size, np.int32)
        made[256 * self.moves[:, 0] + self.moves[:, 1]] = self.moves[:, 2]
        return made


def read_vocabulary(model_file: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model with byte pieces. A piece weighs ``(1 + rank) ** -sharpness``,
    where the rank is what the model's scores count down from 0."""
    if not 0 <= sharpness <= MAX_SHARPNESS:
        raise ValueError(f"sharpness must be from 0 to {MAX_SHARPNESS}")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids = [], np.full(256, -1, np.int32)
    nodes: dict[bytes, int] = {b"": 1}
    moves, node_piece, node_weight = [], [-1, -1], [0.0, 0.0]
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            pieces.append(bytes([int(text[3:5], 16)]))
            byte_ids[pieces[-1][0]] = i
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            piece = text.replace("▁", " ").encode()
            pieces.append(piece)
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(node_piece)
                    moves.append((nodes[piece[:n - 1]], piece[n - 1], len(node_piece)))
                    node_piece.append(-1)
                    node_weight.append(0.0)
            node_piece[nodes[piece]] = i
            node_weight[nodes[piece]] = (1.0 + abs(model.get_score(i))) ** -sharpness
    if (byte_ids < 0).any():
        raise ValueError("the model has no byte pieces, so decoding could lose characters")
    return Vocabulary(pieces, byte_ids, float(len(pieces)) ** -sharpness, np.array(moves, np.int32),
                      np.array(node_piece, np.int32), np.array(node_weight))


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Borders of the units: spaces with the word after them."""
    border = np.zeros(data.size + 1, bool)
    border[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
    border[offsets] = True
    edges = np.flatnonzero(border)
    return edges[:-1], edges[1:]


def _lattice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary,
             table: np.ndarray) -> tuple[np.ndarray, ...]:
    """Forward filtering. For the units ``data[start:end]``, laid one after the other with a node
    before, between and after their bytes: the first node of each unit, the first arc into each
    node, and for each arc the share of the paths into its node up to it, its length and piece."""
    size = (ends - starts).astype(np.int32)
    node = np.concatenate([[0], np.cumsum(size + 1)]).astype(np.int32)
    owner = np.repeat(np.arange(size.size, dtype=np.int32), size)
    inside = np.arange(owner.size, dtype=np.int32) - np.repeat(node[:-1] - np.arange(size.size, dtype=np.int32), size)
    unit = np.zeros(owner.size + 1, np.int32)
    unit[:-1] = data[starts[owner] + inside]
    left = size[owner] - inside
    character = 1 + (unit[:-1] >= 0xC0) + (unit[:-1] >= 0xE0).astype(int) + (unit[:-1] >= 0xF0)
    lonely = (unit[:-1] & 0xC0) != 0x80
    at, state, n, arcs = np.arange(owner.size, dtype=np.int32), np.ones(owner.size, np.int32), 0, []
    while at.size:
        state = table[256 * state + unit[at + n]]
        n += 1
        piece = vocabulary.node_piece[state]
        whole = np.flatnonzero(piece >= 0)
        arcs.append((at[whole], np.full(whole.size, n, np.int32), piece[whole], vocabulary.node_weight[state[whole]]))
        if n <= 4:
            lonely[at[whole][character[at[whole]] == n]] = False
        more = np.flatnonzero((state > 0) & (left[at] > n))
        at, state = at[more], state[more]
    # characters without a piece of their own are spelt in bytes
    first = np.flatnonzero(lonely)
    spelt = np.repeat(first, character[first])
    spelt += np.arange(spelt.size) - np.repeat(np.cumsum(character[first]) - character[first], character[first])
    arcs.append((spelt, np.ones(spelt.size, np.int32), vocabulary.byte_ids[unit[spelt]],
                 np.full(spelt.size, vocabulary.byte_weight)))
    # longer pieces first: they are the likeliest, so the draw tries them first
    at, length, piece, weight = (np.concatenate(x[::-1]) for x in zip(*arcs))
    begin = (node[owner] + inside)[at]
    end, depth = begin + length, inside[at] + length
    total = np.zeros(node[-1])
    total[node[:-1]] = 1
    # the weight of all paths to a node is its total times two to its power; nodes not reached have the least
    power = np.full(node[-1], -(1 << 30), np.int32)
    power[node[:-1]] = 0
    order = np.argsort(depth, kind="stable")
    bounds = np.searchsorted(depth[order], np.arange(1, size.max() + 2))
    begin, into, share = begin[order], end[order], weight[order]
    for low, high in zip(bounds, bounds[1:]):
        if low == high:
            continue
        source, target = begin[low:high], into[low:high]
        np.maximum.at(power, target, power[source])
        part = np.ldexp(share[low:high] * total[source], power[source] - power[target])
        np.add.at(total, target, part)
        share[low:high] = np.divide(part, total[target], out=np.zeros(part.size), where=part > 0)
        total[target], more = np.frexp(total[target])
        reached = np.unique(target, return_index=True)[1]
        power[target[reached]] += more[reached]
    reached = share > 0
    order, into, share = order[reached], into[reached], share[reached]
    group = np.argsort(into, kind="stable")
    order, into, running = order[group], into[group], np.cumsum(share[group])
    first_arc = np.searchsorted(into, np.arange(total.size + 1))
    new = first_arc[:-1][first_arc[1:] > first_arc[:-1]]
    running -= np.repeat(running[new] - share[group[new]], np.diff(np.append(new, into.size)))
    running[np.append(new[1:], into.size) - 1] = 1
    return node, first_arc[:-1].astype(np.int32), running, length[order], piece[order].astype(np.int32)


def sample_pieces(column: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary,
                  table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts, one after the other, and the offsets of the texts. ``seeds`` holds a
    64-bit number for each text, and ``table`` is the vocabulary's. Texts get a leading space, as the model's own encoder adds."""
    data, offsets = tokens.text_bytes(column)
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], SPACE)
    offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
    if not data.size:
        return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
    starts, ends = _units(data, offsets)
    _, index, kind = np.unique(tokens.span_hashes(data, starts, ends, exact=True), return_index=True, return_inverse=True)
    node, first_arc, running, length, piece = _lattice(data, starts[index], ends[index], vocabulary, table)
    found = np.full(data.size, -1, np.int32)
    text = np.searchsorted(offsets, starts, side="right") - 1
    seed = tokens.mix(seeds.astype(np.uint64))[text]
    start, place, base = node[kind], ends.copy(), offsets[text]
    now = node[kind + 1] - 1
    while now.size:
        chance = (tokens.mix(seed + (place - base).astype(np.uint64)) >> np.uint64(11)).astype(np.float64) / (1 << 53)
        arc = first_arc[now]
        behind = np.flatnonzero(running[arc] <= chance)
        while behind.size:
            arc[behind] += 1
            behind = behind[running[arc[behind]] <= chance[behind]]
        found[place - 1] = piece[arc]
        now, place = now - length[arc], place - length[arc]
        more = now > start
        if not more.all():
            now, place, start, seed, base = now[more], place[more], start[more], seed[more], base[more]
    count = np.concatenate([[0], np.cumsum(found >= 0)])
    return found[found >= 0], count[offsets]


def join_pieces(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text that the pieces were cut from."""
    return b"".join([vocabulary.pieces[i] for i in ids.tolist()])[1:].decode()


def encode_pieces(documents: DataFrame, vocabulary: Vocabulary, key_col: str = "doc_id", text_col: str = "text",
                  pieces_col: str = "pieces") -> DataFrame:
    """``documents`` with a sampled segmentation of each text as piece ids, seeded by the key.

    A null text has null pieces, an empty one has none. Rows of equal key and text get equal
    pieces; a null key is a key like any other. A column named ``pieces_col`` is replaced.
    """
    kept = documents.drop(pieces_col)
    schema = kept.withColumn(pieces_col, F.lit(None).cast("array<int>")).schema
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    seed = "seed"
    while seed in map(str.lower, kept.columns):
        seed = f"_{seed}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.table()
        for block in tokens.blocks(batches, text_col):
            column = block.column(text_col)
            ids, offsets = sample_pieces(column, block.column(seed).to_numpy().view(np.uint64),
                                         shared.value, table)
            made = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids), mask=column.is_null())
            yield pa.RecordBatch.from_arrays([*block.columns[:-1], made], [*block.schema.names[:-1], pieces_col])

    return kept.withColumn(seed, F.xxhash64(key_col)).mapInArrow(run, schema)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary, pieces_col: str = "pieces",
                  text_col: str = "decoded") -> DataFrame:
    """``encoded`` with the text that each row's pieces spell (null where they are null)."""
    kept = encoded.drop(text_col)
    schema = kept.withColumn(text_col, F.lit(None).cast("string")).schema
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [join_pieces(x.values.to_numpy(), shared.value) if x.is_valid else None
                         for x in part.column(pieces_col)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, text_col])

    return kept.mapInArrow(run, schema)


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Sampled pieces of each of ``documents``, and whether they decode to the same text."""
    vocabulary = read_vocabulary(default_model())
    documents = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    decoded = decode_pieces(encode_pieces(documents, vocabulary), vocabulary)
    return decoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).alias("n_pieces"), "pieces",
                          F.col("text").eqNullSafe(F.col("decoded")).alias("lossless"))
