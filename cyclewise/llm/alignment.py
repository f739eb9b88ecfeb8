"""Alignment of two tokenizers' tokens, and how often their ids are linked corpus-wide.

A text, with a space in front, is encoded by a byte-level BPE (A) and by a
SentencePiece model (B).  Wherever tokens of both end at the same byte, a
group ends.  Groups are found by pointer jumping: every token points to the
farthest-right token of the other side that overlaps it, and repeated
doubling of these pointers leads every token to the last one of its group.
All tokens of one group are linked with each other.

``with_support`` then compares links across texts.  An id pair's count is the
number of texts that hold it linked.  The most frequent pairs, fewer than
``HOT_PAIRS`` whatever the input, are looked up inside the tasks, and the rest is
joined by shuffle.

Defined results: null and empty texts, and texts that either tokenizer cannot
give back byte by byte, have no tokens, and zeros throughout.  Special tokens
written out in a text are ordinary text.  Repeated rows count as texts of their own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.llm import packing, pieces
from cyclewise.llm.tables import written
from cyclewise.llm.words import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Id pairs whose counts every task may hold; 12 bytes each.
HOT_PAIRS = 1 << 20
#: Distinct id pairs that a task counts before it passes them on.
COUNTED = 1 << 21
#: B's ids take the low bits of a pair.
B_BITS = 20

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


class TokenBytes:
    """The bytes of every id of a vocabulary, and their lengths."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens])

    def join(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _piece_bytes(model) -> list[bytes]:
    return [
        bytes([int(piece[3:-1], 16)]) if model.is_byte(k) else piece.replace(pieces.MARKER, " ").encode()
        for k, piece in ((k, model.id_to_piece(k)) for k in range(model.get_piece_size()))
    ]


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A token and of every B token, numbered from 0 in text order.

    Both sides cover the same bytes.  A token's successor is the token of the
    other side that holds its last byte; where both end together, B's is the last.
    """
    n = len(a_ends)
    of_a = n + np.searchsorted(b_ends, a_ends)
    of_b = np.searchsorted(a_ends, b_ends)
    together = a_ends[of_b] == b_ends if n else np.zeros(0, bool)
    successor = np.concatenate([of_a, np.where(together, n + np.arange(len(b_ends)), of_b)])
    while True:
        further = successor[successor]
        if np.array_equal(further, successor):
            break
        successor = further
    number = np.cumsum(together) - 1
    group = number[successor - n]
    return group[:n], group[n:]


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group, in order, and how often each occurs."""
    keys, times = np.unique(group << B_BITS | ids, return_counts=True)
    return keys >> B_BITS, keys & ((1 << B_BITS) - 1), times


def linked_pairs(a_group, a_ids, b_group, b_ids, text_of_group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, id pair and number of links of every distinct pair in a text."""
    ga, a, a_times = _distinct(a_group, a_ids)
    gb, b, b_times = _distinct(b_group, b_ids)
    first, after = np.searchsorted(gb, ga), np.searchsorted(gb, ga, side="right")
    width = after - first
    left = np.repeat(np.arange(len(ga)), width)
    right = np.arange(len(left)) - np.repeat(np.cumsum(width) - width, width) + first[left]
    text, pair, times = text_of_group[ga[left]], a[left] << B_BITS | b[right], a_times[left] * b_times[right]
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(pair, prepend=-1))
    return text[new], pair[new], np.add.reduceat(times, new) if len(new) else times


class Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = packing.Tokenizer(byte_file), pieces.Encoder(piece_file)
        self.a_bytes = TokenBytes([self.a.model.decode_single_token_bytes(k) for k in range(self.a.model.max_token_value + 1)])
        self.b_bytes = TokenBytes(_piece_bytes(self.b.model))
        # What follows an id in the written groups: another id of its side, B's side, another group, or nothing.
        self.written = [b"%d%s" % (k, mark) for k in range(max(len(self.a_bytes.tokens), len(self.b_bytes.tokens))) for mark in (b",", b"|", b";", b"")]

    def ids(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if either side does not give the text back."""
        if text:
            whole = b" " + text.encode()
            a = np.frombuffer(self.a.encode(" " + text), self.a.kind).astype(np.int64)
            b = np.frombuffer(self.b.encode([text])[0], "<i4").astype(np.int64)
            if self.a_bytes.join(a) == whole == self.b_bytes.join(b):
                return a, b
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def align(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """A row per text of ``batch (doc_id, text)``, all texts worked on together."""
        both = [self.ids(text) for text in batch.column(1).to_pylist()]
        n_a, n_b = (np.array([len(x[side]) for x in both], np.int64) for side in (0, 1))
        a, b = (np.concatenate([x[side] for x in both]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_bytes.lengths[a]), np.cumsum(self.b_bytes.lengths[b])
        a_group, b_group = group_ends(a_ends, b_ends)
        groups = int(b_group[-1]) + 1 if len(b_group) else 0
        last = np.flatnonzero(np.diff(b_group, append=groups))
        texts = np.repeat(np.arange(len(both)), n_b)
        text_of_group = texts[last]
        links = np.bincount(a_group, minlength=groups) * np.bincount(b_group, minlength=groups)
        text, pair, times = linked_pairs(a_group, a, b_group, b, text_of_group)
        cuts = np.searchsorted(text, np.arange(len(both) + 1))
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(n_a), pa.array(n_b),
                pa.array(np.bincount(text_of_group, minlength=len(both)).astype(np.int64)),
                pa.array(_sums(text_of_group, links, len(both))),
                pa.array(self._write(a, a_group, b, b_group, n_a, n_b), pa.string()),
                pa.array([pair[x:y].astype("<u8").tobytes() for x, y in zip(cuts[:-1], cuts[1:])], pa.binary()),
                pa.array([times[x:y].astype("<u4").tobytes() for x, y in zip(cuts[:-1], cuts[1:])], pa.binary()),
            ],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
        )

    def _write(self, a, a_group, b, b_group, n_a, n_b) -> list[str]:
        """Each text's groups in the form ``a1,a2|b1;a3|b2,b3``."""
        a_mark = np.where(np.diff(a_group, append=-1) != 0, 1, 0)
        b_mark = np.where(np.diff(b_group, append=-1) != 0, 2, 0)
        b_mark[np.cumsum(n_b)[n_b > 0] - 1] = 3
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        written = np.concatenate([4 * a + a_mark, 4 * b + b_mark])[order]
        ends = np.cumsum(n_a + n_b)
        return [b"".join(map(self.written.__getitem__, written[end - n : end].tolist())).decode() for end, n in zip(ends, n_a + n_b)]


def _sums(place: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Exact whole sums of ``values`` by ``place``, which is in order."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    at = np.searchsorted(place, np.arange(n + 1))
    return sums[at[1:]] - sums[at[:-1]]


def align(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """A row per text: token, group and link counts, the ``groups``, and its distinct linked id ``pairs``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, group by group.
    ``pairs`` (packed unsigned 64-bit, A's id above B's 20 bits) and ``times``
    (packed unsigned 32-bit) say how many links each pair of ids has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_file, piece_file)
        yield from map(aligner.align, slices(batches, 1))

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` and the number of texts that hold it linked, counted within tasks before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            new, times = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8"), return_counts=True)
            pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, times]), len(pairs)).astype(np.int64)
            if len(pairs) > COUNTED:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "texts"])
                pairs, counts = pairs[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "texts"])

    return aligned.select("pairs").mapInArrow(run, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))


def with_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, links whose pair is the most frequent of its A id, and ``count_sum`` over all links."""
    # Written once, so that the row numbers stay what they are.
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-rows")
    counts = written(pair_counts(rows), "aligned-counts")
    # One number per id of A's vocabulary.
    best = counts.groupBy(F.shiftright("pair", B_BITS).alias("a")).agg(F.max("texts").alias("texts")).toArrow()
    highest = np.zeros(max(best["a"].to_pylist(), default=0) + 1, np.int64)
    highest[best["a"].to_numpy()] = best["texts"].to_numpy()
    # Fewer than HOT_PAIRS pairs can have more than this share of all counts.
    total = counts.agg(F.sum("texts")).first()[0] or 0
    is_hot = F.col("texts") > F.lit(total // HOT_PAIRS + 1)
    hot = counts.where(is_hot).toArrow().sort_by("pair")
    hot_pairs, hot_texts = hot["pair"].to_numpy(), hot["texts"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, times = (np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).astype(np.int64) for c, kind in ((1, "<i8"), (2, "<u4")))
            text = np.repeat(np.arange(len(batch)), [len(x.as_buffer()) // 8 for x in batch.column(1)])
            at = np.minimum(np.searchsorted(hot_pairs, pair), len(hot_pairs) - 1)
            known = hot_pairs[at] == pair if len(hot_pairs) else np.zeros(len(pair), bool)
            texts = np.where(known, hot_texts[at], 0) if len(hot_pairs) else np.zeros(len(pair), np.int64)
            top = highest[pair >> B_BITS]
            cuts = np.searchsorted(text[~known], np.arange(len(batch) + 1)).astype(np.int32)
            rest = pa.StructArray.from_arrays([pa.array(x[~known]) for x in (pair, times, top)], ["pair", "times", "top"])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(_sums(text, times * (known & (texts == top)), len(batch))),
                    pa.array(_sums(text, times * texts, len(batch))), pa.ListArray.from_arrays(pa.array(cuts), rest),
                ],
                ["row", "n_best", "count_sum", "rest"],
            )

    looked_up = written(
        rows.select("row", "pairs", "times").mapInArrow(
            run, "row long, n_best long, count_sum long, rest array<struct<pair: long, times: long, top: long>>"
        ),
        "aligned-support",
    )
    rare = looked_up.select("row", F.explode("rest").alias("r")).select("row", "r.*").join(counts.where(~is_hot), "pair").select(
        "row", F.when(F.col("texts") == F.col("top"), F.col("times")).otherwise(0).alias("n_best"), (F.col("times") * F.col("texts")).alias("count_sum")
    )
    support = looked_up.select("row", "n_best", "count_sum").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )
    return rows.drop("pairs", "times").join(support, "row").drop("row")
