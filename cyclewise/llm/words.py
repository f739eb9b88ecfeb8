"""Word hashes of whole Arrow batches of text, without a Python loop over words.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
``A-Z`` count as ``a-z`` unless ``CASED`` byte values are asked for.  Equal words get equal 64-bit hashes wherever they
stand: a word's hash is a polynomial over random byte values, read off one
running sum and shifted back to the word's own start.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes hashed in one go, so that the work arrays stay in the processor's cache.
SPAN = 1 << 17
#: An odd multiplier and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


#: UTF-8 bytes of text that a task works on at a time.
SLICE = 1 << 21


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    cased = values.copy()
    values[65:91] = values[97:123]
    inside = np.ones(256, dtype=bool)
    inside[list(WHITE_SPACE)] = False
    return values, cased, inside


VALUES, CASED, INSIDE = _tables()
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, SPAN * 2), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """Stretches of rows with at most ``SLICE`` bytes of text in ``column``; a longer text stands alone."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1][1:]
        row = 0
        while row < len(batch):
            begun = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, begun + SLICE, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


class Words:
    """All words of a batch: byte ``starts`` and ``ends``, ``hashes``, and ``bounds`` of each text's words."""

    def __init__(self, column: pa.Array, inside: np.ndarray = INSIDE, values: np.ndarray = VALUES):
        """``inside`` says for each byte value whether it belongs to words; ``values`` tells the bytes apart."""
        self.values = values
        data, at = text_bytes(column)
        inside = inside[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = at[1:] > at[:-1]
        edges = at[:-1][filled]
        first[edges] = inside[edges]
        edges = at[1:][filled] - 1
        last[edges] = inside[edges]
        self.data, self.text_offsets = data, at
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, at)
        self.hashes = self.pieces(self.starts, self.ends)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``starts .. ends``, which are in order and do not overlap."""
        out = np.zeros(len(starts), np.uint64)
        cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(self.data), SPAN)), len(starts)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            low, high = starts[a], ends[b - 1]
            sums = np.zeros(high - low + 1, np.uint64)
            np.cumsum(self.values[self.data[low:high]] * powers(BASE, high - low), out=sums[1:])
            out[a:b] = (sums[ends[a:b] - low] - sums[starts[a:b] - low]) * powers(INVERSE, high - low)[starts[a:b] - low]
        return mixed(out)


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """For each text its distinct ``size``-word shingles, as sorted hashes.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h = words.hashes
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    rolled = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for k in range(size if len(rolled) else 0):
        rolled += h[k : k + len(rolled)] * weights[k]
    rolled = mixed(rolled)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        else:
            out.append(mixed((h[a:b] * weights[: b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else h[:0])
    return out
