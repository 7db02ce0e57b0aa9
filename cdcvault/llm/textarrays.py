"""Words of whole text columns as numpy arrays, taken from Arrow's buffers without Python strings.

Texts are handled as UTF-8 bytes. Word separators must be ASCII characters, so that cutting the
bytes cuts the characters. Every word gets a 64-bit hash; equal words have equal hashes in every
task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
"""Bytes of text worked on at a time; a longer text is worked on alone."""

_U64 = np.uint64
_BASE = _U64(0x9E3779B97F4A7C15)
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=_U64)


def byte_table(separators: str) -> np.ndarray:
    """Maps a text byte to its lower-case form (A-Z only), or to 0 if it separates words.

    A NUL character that doesn't separate words takes the place of an "A", which no lower-case text has.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = ord("A")
    table[[ord(c) for c in separators]] = 0
    return table


WHITE_SPACE = byte_table(" \t\n\v\f\r")
"""Words are runs without white space."""


@dataclass
class Words:
    """Words of consecutive rows. Row i of the slice has words ``bounds[i]:bounds[i + 1]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits (the finaliser of splitmix64)."""
    x = x ^ (x >> _U64(30))
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class _Powers:
    """Powers of an odd base modulo 2**64, grown as longer slices come."""

    def __init__(self, base: int) -> None:
        self.base, self.values = base, np.ones(1, _U64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            values = np.full(max(n, SLICE_BYTES + 1), _U64(self.base), _U64)
            values[0] = 1
            self.values = np.multiply.accumulate(values)
        return self.values[:n]


_FORWARD, _BACK = _Powers(int(_BASE)), _Powers(pow(int(_BASE), -1, 2**64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each row's bounds in them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``most`` bytes each, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


def word_slices(column: pa.Array, table: np.ndarray = WHITE_SPACE) -> Iterator[Words]:
    """The words of a text column, lower-cased (A-Z), a slice of rows at a time."""
    data, offsets = text_bytes(column)
    for first, end in row_slices(offsets):
        starts_at = offsets[first : end + 1] - offsets[first]
        folded = table[data[offsets[first] : offsets[end]]]
        begins, ends = word_edges(folded != 0, starts_at)
        bounds = np.searchsorted(begins, starts_at)
        bounds[-1] = len(begins)
        n = len(folded)
        sums = np.zeros(n + 1, _U64)
        np.cumsum(_CODES[folded] * _FORWARD.upto(n), out=sums[1:])
        hashes = (sums[ends] - sums[begins]) * _BACK.upto(n + 1)[begins]
        yield Words(first, bounds, mix(hashes))


def word_edges(inside: np.ndarray, starts_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of runs of word bytes; a row's end also ends its last word."""
    before = np.empty(len(inside) + 1, bool)
    before[0], before[1:] = False, inside
    before[starts_at] = False
    begins = np.flatnonzero(inside & ~before[:-1])
    after = np.empty(len(inside) + 1, bool)
    after[-1], after[:-1] = False, inside
    after[starts_at] = False
    return begins, np.flatnonzero(inside & ~after[1:]) + 1
