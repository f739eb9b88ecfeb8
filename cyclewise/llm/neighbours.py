"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes whose
Hamming distance follows their Euclidean distance.  Codes are split into
substrings, and each block of rows has an index per substring.  If two codes
differ in at most ``r`` bits, some substring differs in at most
``r / number of substrings``, so probing those buckets retrieves every code
within the radius.  Distances on the original vectors rank what is found.

Blocks of queries meet blocks of rows in separate tasks; only each block's
nearest rows leave a task.  A query that finds too few codes in a block is
compared with the whole block.

Defined results: vectors that are null, zero, of another length than most, or
hold null or non-finite numbers take no part; ties go to the smaller id; a
query gets all other rows if there are no more than ``k``.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUBSTRING = 16
ROW_BLOCK, QUERY_BLOCK = 1 << 16, 1 << 12


@dataclass(frozen=True)
class Codes:
    """``sign((x - mean) @ rotation)`` and the Hamming radius that holds the sampled neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1)
        return np.ascontiguousarray(bits).view(np.uint16)


def _hamming(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def learn(sample: np.ndarray, k: int, share: float = 0.98, turns: int = 30) -> Codes:
    """Iterative quantisation: rotate the principal axes until signs lose least.

    The radius is the smallest that holds ``share`` of the ``k`` nearest
    neighbours among the sampled rows.  More rows only bring neighbours closer.
    """
    mean, width = sample.mean(axis=0), sample.shape[1]
    bits = -(-width // SUBSTRING) * SUBSTRING
    centred = sample - mean
    axes = np.linalg.svd(centred, full_matrices=False)[2] if len(sample) >= width else np.eye(width)
    axes = np.hstack([axes.T, np.random.default_rng(1).normal(size=(width, bits - width)) / np.sqrt(width)])
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(bits, bits)))[0]
    projected = centred @ axes
    for _ in range(turns):
        u, _, v = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (u @ v).T
    codes = Codes(mean, axes @ turn, 0)
    own, found = codes.of(sample), []
    for q in range(min(300, len(sample))):
        distance = ((sample - sample[q]) ** 2).sum(axis=1)
        distance[q] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        found.append(_hamming(own[near], own[q]))
    found = np.concatenate(found) if found else np.zeros(0, np.int64)
    return Codes(mean, codes.rotation, int(np.quantile(found, share, method="higher")) if len(found) else bits)


class MultiIndex:
    """Rows of a block by the value of each code substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(codes[:, m], kind="stable") for m in range(codes.shape[1])]
        self.starts = [np.searchsorted(codes[o, m], np.arange((1 << SUBSTRING) + 1)) for m, o in enumerate(self.order)]

    def within(self, code: np.ndarray, radius: int, flips: np.ndarray) -> np.ndarray:
        """Rows whose code differs from ``code`` in at most ``radius`` bits; ``flips`` are the probes of a substring."""
        found = np.zeros(len(self.codes), bool)
        for m, (order, starts) in enumerate(zip(self.order, self.starts)):
            values = code[m] ^ flips
            first, last = starts[values], starts[values.astype(np.int64) + 1]
            filled = last > first
            first, size = first[filled], (last - first)[filled]
            at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            found[order[at]] = True
        rows = np.flatnonzero(found)
        return rows[_hamming(self.codes[rows], code) <= radius]


def probes(radius: int) -> np.ndarray:
    """All substring values with at most ``radius`` bits set."""
    return np.array(
        [sum(1 << b for b in c) for n in range(min(radius, SUBSTRING) + 1) for c in combinations(range(SUBSTRING), n)], np.uint16
    )


def _vectors(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(np.float64).reshape(len(table), -1)


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(rows: DataFrame, queries: Column, k: int = 10, sample_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest other rows of each row where ``queries`` holds.

    ``rows`` has ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the Euclidean distance.  The codes are
    learned on at most about ``sample_rows`` vectors; every row is indexed.
    """
    rows = rows.where(_usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"), queries.alias("asks"))
    width = rows.agg(F.mode(F.size("vector"), True)).first()[0]
    rows = rows.where(F.size("vector") == (width or 0))
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    sample = rows.select("vector").sample(min(1.0, sample_rows / max(1, count)), seed=3).toArrow()
    codes = learn(_vectors(sample), k) if len(sample) else Codes(np.zeros(width or 1), np.eye(width or 1), 0)
    row_blocks, query_blocks = (max(1, -(-n // size)) for n, size in ((count, ROW_BLOCK), (asking, QUERY_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return df.select(
            "vec_id", "vector", F.expr(f"pmod(xxhash64(vec_id), {blocks})").cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other),
        )

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(asked):
            ids, vectors = block["vec_id"].to_numpy(), _vectors(block)
            index = MultiIndex(codes.of(vectors))
            flips = probes(codes.radius // index.codes.shape[1])
            points = _vectors(asked)
            for query, point, code in zip(asked["vec_id"].to_pylist(), points, codes.of(points)):
                near = index.within(code, codes.radius, flips)
                near = near[ids[near] != query]
                if len(near) < k:
                    near = np.flatnonzero(ids != query)
                distance = np.sqrt(((vectors[near] - point) ** 2).sum(axis=1))
                if len(near) > k:
                    close = distance <= np.partition(distance, k - 1)[k - 1]
                    near, distance = near[close], distance[close]
                best = np.lexsort([ids[near], distance])[:k]
                out += [(query, int(ids[near[b]]), float(distance[b])) for b in best]
        query, found, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()), "score": pa.array(score, pa.float64())})

    blocks = dealt(rows, "r", row_blocks, "q", query_blocks).groupBy("r", "q")
    asked = dealt(rows.where("asks"), "q", query_blocks, "r", row_blocks).groupBy("r", "q")
    found = blocks.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
