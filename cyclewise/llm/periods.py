"""Runs of words that repeat with a period, found with a run-length grammar.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, with the smallest such period, that no neighbouring word extends.

1. Recompression builds a grammar over all texts of a batch: levels alternate
   between replacing blocks of one symbol by a symbol, and replacing pairs, whose
   first symbol comes from one half of the alphabet and whose second from the
   other.  Equal stretches are replaced alike, but for a few symbols at their ends.
2. A run of ``repeats`` periods covers a point of a grid with that many periods
   less one between its points.  For every period and grid point, one look at
   two words says whether a run may be there.
3. The grammar answers how far the texts behind two positions agree, in either
   direction, in one step per level up and one per level down.  That gives the
   exact ends of the run.

No suffix array is built, and all texts and queries of a batch take each step together.

Defined results: null and wordless texts have no run and collapse to an empty
text; words differ by case; repeated rows give repeated results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cyclewise.llm import words
from cyclewise.llm.words import mixed, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Grid points looked at together.
POINTS = 1 << 21

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Level:
    """Symbols of one level, and the symbol of the next level that each belongs to."""

    def __init__(self, symbols: np.ndarray, blocks: bool, fixed: np.ndarray, number: int):
        """``fixed`` marks text ends, which stand alone.  Every level ``number`` halves the alphabet anew."""
        self.symbols, self.blocks = symbols, blocks
        same = np.zeros(len(symbols), bool)
        if blocks:
            same[1:] = symbols[1:] == symbols[:-1]
        else:
            second = (mixed(symbols + np.uint64(number)) & np.uint64(1)).astype(bool)
            same[1:] = ~second[:-1] & second[1:] & ~fixed[1:] & ~fixed[:-1]
        self.first = np.flatnonzero(~same)
        self.last = np.append(self.first[1:], len(symbols)) - 1
        self.parent = np.cumsum(~same) - 1

    def above(self) -> np.ndarray:
        """Symbols of the next level; equal ones stand for equal words."""
        count = (self.last - self.first + 1).astype(np.uint64)
        head, tail = self.symbols[self.first], self.symbols[self.last]
        if self.blocks:
            return np.where(count > 1, mixed(head + count * np.uint64(words.BASE)), head)
        return np.where(count > 1, mixed(mixed(head) + tail), head)


class Grammar:
    """Levels of recompression over texts that are separated by symbols of their own."""

    def __init__(self, symbols: np.ndarray, fixed: np.ndarray):
        self.levels: list[Level] = []
        while not (fixed[1:] | fixed[:-1]).all():
            for blocks in (True, False):
                level = Level(symbols, blocks, fixed, len(self.levels))
                self.levels.append(level)
                symbols, fixed = level.above(), fixed[level.first]

    def agreement(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from positions ``x`` and ``y`` on, going right (``step`` 1) or left (-1)."""
        begun, out = x, np.zeros(len(x), np.int64)
        # Going up: both positions move past what they share until each begins a symbol of the next level.
        waiting, at = [], np.arange(len(x))
        for level in self.levels:
            near, far = (level.first, level.last) if step > 0 else (level.last, level.first)
            up_x, up_y = level.parent[x], level.parent[y]
            inside = (near[up_x] != x) | (near[up_y] != y)
            left = np.where(inside, np.minimum(np.abs(far[up_x] - x), np.abs(far[up_y] - y)) + 1, 0)
            if not level.blocks:
                left = inside.astype(np.int64)
            stop = inside & (level.symbols[x] != level.symbols[y])
            x, y = np.where(stop, x, x + step * left), np.where(stop, y, y + step * left)
            up_x, up_y = level.parent[x], level.parent[y]
            stop |= (near[up_x] != x) | (near[up_y] != y)
            waiting.append((at[stop], x[stop], y[stop]))
            go = ~stop
            at, x, y = at[go], up_x[go], up_y[go]
        # Going down: the first symbols that differ are narrowed to the first words that differ.
        for level, (more, more_x, more_y) in zip(reversed(self.levels), reversed(waiting)):
            near, far = (level.first, level.last) if step > 0 else (level.last, level.first)
            up_x, up_y = x, y
            x, y = near[up_x], near[up_y]
            shared = np.minimum(np.abs(far[up_x] - x), np.abs(far[up_y] - y)) + 1
            shared = np.where(level.symbols[x] == level.symbols[y], shared if level.blocks else 1, 0)
            at, x, y = np.concatenate([at, more]), np.concatenate([x + step * shared, more_x]), np.concatenate([y + step * shared, more_y])
        out[at] = np.abs(x - begun[at])
        return out


def _grid(n: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, period and grid point of every place where a run of ``repeats`` periods would show."""
    most = n // repeats
    text = np.repeat(np.arange(len(n)), most)
    period = np.arange(1, len(text) + 1) - np.repeat(np.cumsum(most) - most, most)
    points = (n[text] - period - 1) // ((repeats - 1) * period) + 1
    cuts = np.searchsorted(np.cumsum(points), np.arange(0, points.sum() + POINTS, POINTS), side="right") if len(points) else []
    for a, b in zip(cuts[:-1], cuts[1:]):
        count = points[a:b]
        which = np.repeat(np.arange(a, b), count)
        place = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        yield text[which], period[which], place * (repeats - 1) * period[which]


def find_runs(hashes: np.ndarray, bounds: np.ndarray, repeats: int, shortest: int) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs, in that order of importance."""
    n = np.diff(bounds)
    # One separator in front of every text and one behind the last.
    own = np.arange(len(hashes)) + np.repeat(np.arange(1, len(n) + 1), n)
    symbols, fixed = np.zeros(len(hashes) + len(n) + 1, np.uint64), np.ones(len(hashes) + len(n) + 1, bool)
    fixed[own] = False
    symbols[own] = hashes
    symbols[fixed] = mixed(np.arange(1, len(n) + 2, dtype=np.uint64))
    begin = bounds[:-1] + np.arange(1, len(n) + 1)
    found = []
    for text, period, point in _grid(n, repeats):
        x = begin[text] + point
        hit = symbols[x] == symbols[x + period]
        found.append(np.stack([text[hit], period[hit], x[hit]]))
    text, period, x = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    if not len(text):
        return np.zeros((0, 4), np.int64)
    grammar = Grammar(symbols, fixed)
    after = grammar.agreement(x, x + period, 1)
    before = grammar.agreement(x - 1, x + period - 1, -1)
    length = before + after + period
    long = (length >= repeats * period) & (length >= shortest)
    runs = np.stack([text, x - before - begin[text], length, period], axis=1)[long]
    runs = runs[np.lexsort(runs.T[[3, 2, 1, 0]])]
    # A stretch that also repeats with a multiple of its period is one run, of the smallest.
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :3], axis=0) != 0).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort(runs.T[[3, 1, 0]])]


def _kept(w: words.Words, runs: np.ndarray) -> np.ndarray:
    """Words outside of runs and within the first period of every run that holds them."""
    edges = np.zeros(len(w.starts) + 1, np.int64)
    first = w.bounds[runs[:, 0]] + runs[:, 1]
    np.add.at(edges, first + runs[:, 3], 1)
    np.add.at(edges, first + runs[:, 2], -1)
    return np.cumsum(edges)[:-1] == 0


def _joined(w: words.Words, keep: np.ndarray) -> pa.Array:
    """Every text's words marked in ``keep``, with one space between them."""
    text = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))[keep]
    starts, ends = w.starts[keep], w.ends[keep]
    spaced = np.diff(text, append=-1) == 0
    edges = np.zeros(len(w.data) + 2, np.int8)
    edges[starts] += 1
    edges[ends + spaced] -= 1
    chosen = np.cumsum(edges[:-2], dtype=np.int8).astype(bool)
    data = w.data.copy()
    data[ends[spaced]] = 32
    offsets = np.concatenate([[0], np.cumsum(chosen)])[w.text_offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[chosen]))


def collapse_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """``doc_id``, ``n_words``, all ``runs`` by start and period, and the ``collapsed`` text of every document.

    Runs have at least ``repeats`` periods and ``shortest`` words.  The
    collapsed text keeps the first period of each and joins words by one space.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            w = words.Words(batch.column(1), values=words.CASED)
            runs = find_runs(w.hashes, w.bounds, repeats, shortest)
            cuts = np.searchsorted(runs[:, 0], np.arange(len(batch) + 1)).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(runs[:, k].copy()) for k in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(np.diff(w.bounds).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(cuts), fields), _joined(w, _kept(w, runs)),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, RUNS)
