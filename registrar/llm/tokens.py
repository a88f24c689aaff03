"""Word and n-gram hashes of whole text columns, computed with numpy on Arrow buffers.

No Python string is made per word: word borders are found on the UTF-8 bytes of many texts
at once, and a prefix sum of byte codes gives every word's 64-bit hash. ``A-Z`` hash like
``a-z``; all other bytes keep their own code.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_GRAM = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit result (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_CODES = _EXACT_CODES.copy()
_CODES[65:91] = _CODES[97:123]
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

#: Bytes that belong to words: all but space and tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False
#: Bytes that belong to words: ASCII letters and digits, and every byte of other characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2^64."""
    global _powers
    if _powers[0].size < n:
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        if size > 8 * BLOCK_BYTES:
            return made[0], made[1]
        _powers = (made[0], made[1])
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``; ``exact`` tells ``A-Z`` from ``a-z``."""
    power, inverse = _power_tables(data.size + 1)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum((_EXACT_CODES if exact else _CODES)[data] * power[:data.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words(NamedTuple):
    """Words of a block of texts. ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    text_starts: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column (null is empty) and the offsets of its texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Borders of all words of a column: the longest runs of ``word_bytes`` within a text."""
    data, offsets = text_bytes(column)
    inside = word_bytes[data]
    before = np.zeros(data.size + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(data.size + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int,
           short_whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every n-gram of words, in text order. With ``short_whole``, a
    text of fewer words, but not none, gives its whole sequence as one n-gram."""
    counts = np.diff(first)
    text = np.repeat(np.arange(counts.size), counts)
    found = []
    for k in range(1 if short_whole else n, n + 1):
        if k < n:
            at = first[:-1][counts == k]
        else:
            at = np.flatnonzero(np.arange(text.size) + n <= first[1:][text]) if text.size else text
        total = np.full(at.size, k, np.uint64)
        for j in range(k):
            total = total * _GRAM + hashes[at + j]
        found.append((text[at], mix(total)))
    return np.concatenate([t for t, _ in found]), np.concatenate([h for _, h in found])


def blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``BLOCK_BYTES`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(size, done + BLOCK_BYTES, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_blocks(column: pa.Array) -> Iterator[pa.Array]:
    """A column cut as ``blocks`` does, to keep work on a long one within bounded memory."""
    for block in blocks(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text"):
        yield block.column("text")


def joined_offsets(parts: list[np.ndarray]) -> np.ndarray:
    """Offsets of blocks, each beginning with 0, as offsets into the joined blocks."""
    found, at = [np.zeros(1, np.int64)], 0
    for part in parts:
        found.append(part[1:] + at)
        at += part[-1]
    return np.concatenate(found)


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as the signed longs that Spark has."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose row i holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    at = (np.asarray(offsets) * values.itemsize).astype(np.int64)
    made = pa.Array.from_buffers(pa.large_binary(), at.size - 1,
                                 [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values))])
    return made.cast(pa.binary())
