"""Numpy views of Arrow text columns: words, hashes of words and of word windows.

A column of texts is treated as one UTF-8 byte array plus row offsets, so the
per-byte work runs in numpy for many rows at once. Rows are handled in blocks
of a few megabytes, which bounds memory however many rows a batch holds; a
single longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000
ASCII_SPACES = frozenset([0x20, *range(0x09, 0x0E)])
LETTERS_AND_DIGITS = frozenset([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)])

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WINDOW_FACTORS = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_bytes(separators: frozenset[int] = ASCII_SPACES) -> np.ndarray:
    """Which byte values belong to words when ``separators`` are the only others."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs without ASCII white space.
SPACED_WORDS = word_bytes()
#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
PLAIN_WORDS = word_bytes(frozenset(range(128)) - LETTERS_AND_DIGITS)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(batch: pa.RecordBatch, text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``limit`` text bytes, or one row."""
    _, offsets = utf8(batch.column(text))
    start, rows = 0, batch.num_rows
    while start < rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), rows)
        yield batch.slice(start, end - start)
        start = end
    # Arrow keeps freed memory for later use, which several workers on one machine cannot afford.
    pa.default_memory_pool().release_unused()


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; every other byte stays."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


@dataclass
class Words:
    """Words of several texts: byte spans, 64-bit hashes and the first word of each row."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    def text(self, first: int, count: int) -> bytes:
        """``count`` words from word ``first`` on, joined by single spaces."""
        spans = zip(self.starts[first : first + count], self.ends[first : first + count])
        return b" ".join(self.data[s:e].tobytes() for s, e in spans)


def words_of(column: pa.Array, in_word: np.ndarray) -> Words:
    """The words of every text in ``column``, with A-Z lower-cased."""
    data, offsets = utf8(column)
    data = lower_ascii(data)
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if len(starts) == 0:
        hashes = np.zeros(0, np.uint64)
    else:
        lengths = ends - starts
        powers = np.full(int(lengths.max()), _BASE)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        letters = data[inside]
        first = np.cumsum(lengths) - lengths
        place = np.arange(len(letters)) - np.repeat(first, lengths)
        hashes = mix64(np.add.reduceat(_BYTE_VALUES[letters] * powers[place], first))
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes, by its first word.

    Runs that cross from one row into the next are included; callers skip them.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total += hashes[i : i + count] * _WINDOW_FACTORS[i % 64]
        if i % 64 == 63:
            total = mix64(total)
    return mix64(total + np.uint64(length))
