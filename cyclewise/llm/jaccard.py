"""Exact Jaccard join of documents on word shingles, with signature trees.

Two documents link when their sets of distinct ``size``-word shingles have a
Jaccard similarity of ``percent`` / 100 or more.

1. Every set is cut by hash range into more parts than two linked sets can
   differ in, so linked sets share at least one whole part.  The parts are
   the join keys; they only say who may meet.
2. Signature trees join the members of a key: nodes hold OR-combined shingle
   bitmaps and size ranges, and a dual traversal drops node pairs whose largest
   possible overlap is too small.
3. Surviving pairs are compared on their whole sets.

Keys with more than ``DENSE`` members are thinned before the trees: members
are compared with one leader, and what links is merged into one component,
inside which the trees compare nothing.

Equal sets are one node throughout, so exact copies cost nothing.

Defined results: null texts and texts without words have an empty set and
link with nothing; texts of fewer words than a shingle have one shingle, their
whole word sequence; repeated rows are exact copies; extra columns are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm import words
from cyclewise.llm.tables import connected_components, discard, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: 64-bit words of a set's bitmap.
BITMAP_WORDS = 32
FANOUT = 8
#: Members of a key that one task joins with one another or with another block.
BLOCK = 4096
#: Members of a key from which on leaders thin them out before the tree join.
DENSE = 3
#: Document ids that may be broadcast (about 16 MB); more are joined by shuffle.
BROADCAST_IDS = 1_000_000


# --- sets and their parts -------------------------------------------------------------------------


def _bands(percent: int) -> np.ndarray:
    """Set sizes at which a new size band starts; linked sets lie in one band or in neighbours."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def part_keys(shingles: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Keys of a set; any two linked sets have one in common.

    Linked sets in a band differ in at most ``worst`` shingles, and each of
    those spoils one part.  So at least ``parts - worst`` parts agree.  Empty
    parts say nothing and are left out, unless a set has so many that they
    could be all that agrees.
    """
    out = []
    home = int(np.searchsorted(bands, len(shingles), side="right")) - 1
    for band in (home, home + 1):
        largest = int(bands[band + 1]) - 1
        worst = 2 * largest * (100 - percent) // (100 + percent)
        parts = worst + 1 + -(-worst // 8)
        edges = np.array([(k << 64) // parts for k in range(1, parts)], dtype=np.uint64) if parts < 64 else (
            np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        )
        cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [len(shingles)]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mixed(shingles), dtype=np.uint64)])
        content = sums[cuts[1:]] - sums[cuts[:-1]]
        empty = cuts[1:] == cuts[:-1]
        place = words.mixed(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40))
        keys = words.mixed(content ^ place)
        out.append(keys if empty.sum() >= parts - worst else keys[~empty])
    return np.concatenate(out)


def _sets(column: pa.Array, size: int) -> list[np.ndarray]:
    return words.shingles(words.Words(column), size)


def _node(shingles: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))))


def _ragged(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node``, the id of the document's set (null when empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                ],
                ["doc_id", "n_shingles", "node"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long")


def parts(docs: DataFrame, size: int, percent: int, part: int = 0, of: int = 1) -> DataFrame:
    """``key`` and ``node`` for every part of every set that is not empty, in one of ``of`` ranges of keys.

    A task gives the parts of equal sets once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = _bands(percent)
        seen: set[int] = set()
        for batch in batches:
            sets = {_node(s): s for s in _sets(batch.column(0), size) if len(s)}
            new = [node for node in sets if node not in seen]
            seen.update(new)
            keys = [part_keys(sets[node], percent, bands) for node in new]
            keys = [k[k % np.uint64(of) == np.uint64(part)] for k in keys]
            yield pa.RecordBatch.from_arrays([pa.array(new, pa.int64()), _ragged(keys)], ["node", "keys"])

    return docs.select("text").mapInArrow(run, "node long, keys array<long>").select(F.explode("keys").alias("key"), "node")


def shared_parts(docs: DataFrame, size: int, percent: int, part: int = 0, of: int = 1) -> DataFrame:
    """The ``parts`` that several different sets have, found in one shuffle by key."""
    members = Window.partitionBy("key")
    keys = parts(docs, size, percent, part, of).select("key", "node", F.min("node").over(members).alias("low"), F.max("node").over(members).alias("high"))
    return keys.where("low < high").select("key", "node").distinct()


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``node``, set size ``n``, bitmap ``bits`` and sorted shingle ``hashes`` of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch.column(0), size)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([_node(s) for s in sets], pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([bitmap(s).tobytes() for s in sets], pa.binary()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                ["node", "n", "bits", "hashes"],
            )

    return docs.select("text").mapInArrow(run, "node long, n long, bits binary, hashes binary")


# --- signature trees ------------------------------------------------------------------------------


def bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP_WORDS * 64, np.uint8)
    bits[shingles % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.uint64)


def _may_link(a_bits, a_n, b_bits, b_n, percent: int) -> np.ndarray:
    """Whether sets with these bitmaps and sizes can be similar enough."""
    only_a = np.bitwise_count(a_bits & ~b_bits).sum(axis=1, dtype=np.int64)
    only_b = np.bitwise_count(b_bits & ~a_bits).sum(axis=1, dtype=np.int64)
    overlap = np.minimum(a_n - only_a, b_n - only_b)
    return 100 * overlap >= percent * (a_n + b_n - overlap)


class SignatureTree:
    """Levels of nodes over sets ordered by size; level 0 holds the sets themselves."""

    def __init__(self, bits: np.ndarray, n: np.ndarray, labels: np.ndarray):
        self.order = np.lexsort([bits[:, 0], n])
        bits, n, labels = bits[self.order], n[self.order], labels[self.order]
        self.levels = [(bits, n, n, np.bitwise_count(bits).sum(axis=1, dtype=np.int64), labels, labels)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, filled, first, last = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(bits, at),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.minimum.reduceat(filled, at),
                    np.minimum.reduceat(first, at),
                    np.maximum.reduceat(last, at),
                )
            )

    def node(self, level: int) -> tuple:
        return self.levels[min(level, len(self.levels) - 1)]


def tree_join(left: SignatureTree, right: SignatureTree, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of two trees (or of one with itself) that may link and have different labels."""
    same = left is right
    stack = [(max(len(left.levels), len(right.levels)) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        a, b = left.node(level), right.node(level)
        mixed = ~((a[4][i] == a[5][i]) & (b[4][j] == b[5][j]) & (a[4][i] == b[4][j]))
        if level == 0:
            keep = mixed & (i < j) if same else mixed
            i, j = i[keep], j[keep]
            keep = _may_link(a[0][i], a[1][i], b[0][j], b[1][j], percent)
            if keep.any():
                yield left.order[i[keep]], right.order[j[keep]]
            continue
        shared = np.bitwise_count(a[0][i] & b[0][j]).sum(axis=1, dtype=np.int64)
        most = np.minimum(
            a[2][i] - np.maximum(0, a[3][i] - shared), b[2][j] - np.maximum(0, b[3][j] - shared)
        )
        keep = mixed & (100 * most >= percent * np.maximum(a[1][i], b[1][j]))
        i, j = i[keep], j[keep]
        if not len(i):
            continue
        below = [len(t.node(level - 1)[0]) for t in (left, right)]
        steps = [FANOUT if level < len(t.levels) else 1 for t in (left, right)]
        i = (i[:, None, None] * steps[0] + np.arange(steps[0])[None, :, None] + np.zeros((1, 1, steps[1]), np.int64)).ravel()
        j = (j[:, None, None] * steps[1] + np.arange(steps[1])[None, None, :] + np.zeros((1, steps[0], 1), np.int64)).ravel()
        keep = (i < below[0]) & (j < below[1])
        if same:
            keep &= i <= j
        i, j = i[keep], j[keep]
        stack += [(level - 1, i[k : k + 65536], j[k : k + 65536]) for k in range(0, len(i), 65536)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, width)


def _tree_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes under one key that may link and are not yet in one component.

    ``members`` has key, node, label, n and bits.  A key with more than
    ``BLOCK`` members is cut into blocks, and each pair of blocks is a group of its own.
    """
    count = members.groupBy("key").agg(F.count("*").alias("members"))
    blocks = members.join(count, "key").withColumn("blocks", F.expr(f"cast(ceil(members / {BLOCK}) as int)"))
    blocks = blocks.withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)")).withColumn(
        "other", F.explode(F.expr("sequence(0, blocks - 1)"))
    )
    rows = blocks.select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("grp"),
        (F.col("own") > F.col("other")).alias("second"), (F.col("own") == F.col("other")).alias("alone"),
        "node", "label", "n", "bits",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            grp = rest["grp"].to_numpy()
            whole = int(np.searchsorted(grp, grp[-1]))
            if whole:
                yield from joined(rest.slice(0, whole))
                rest = rest.slice(whole)
        if rest is not None:
            yield from joined(rest)

    def joined(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        grp, second, alone, node, label, n = (table[c].to_numpy() for c in ("grp", "second", "alone", "node", "label", "n"))
        bits = _matrix(table["bits"], BITMAP_WORDS)
        cuts = [0, *(np.flatnonzero(np.diff(grp)) + 1), len(grp)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            sides = [np.arange(a, b)] if alone[a] else [a + np.flatnonzero(second[a:b] == x) for x in (False, True)]
            if min(map(len, sides)) == 0:
                continue
            trees = [SignatureTree(bits[s], n[s], label[s]) for s in sides]
            for i, j in tree_join(trees[0], trees[-1], percent):
                x, y = node[sides[0][i]], node[sides[-1][j]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["a", "b"])

    return rows.repartition("grp").sortWithinPartitions("grp").mapInArrow(run, "a long, b long").distinct()


# --- the join -------------------------------------------------------------------------------------


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs (a, b)`` that link: bitmaps and sizes rule most others out before whole sets travel."""

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [batch.column(c).to_numpy() for c in ("a_n", "b_n")]
            bits = [_matrix(batch.column(c), BITMAP_WORDS) for c in ("a_bits", "b_bits")]
            yield batch.select(["a", "b"]).filter(pa.array(_may_link(bits[0], n[0], bits[1], n[1], percent)))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_hashes"), batch.column("b_hashes")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in columns))

    near = pairs.join(side("a", "n", "bits"), "a").join(side("b", "n", "bits"), "b").mapInArrow(possible, "a long, b long")
    return near.join(side("a", "hashes"), "a").join(side("b", "hashes"), "b").mapInArrow(similar, "a long, b long")


def _labelled(keys: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``keys`` with the component of each node as ``label``; a node without links is its own."""
    if labels is None:
        return keys.withColumn("label", F.col("node"))
    return keys.join(labels, "node", "left").select("key", "node", F.coalesce("component", "node").alias("label"))


def _leader_links(keys: DataFrame, sets: DataFrame, percent: int) -> list[DataFrame]:
    """Tables of links between the members of a key and one leader each, in up to eight turns."""
    links: list[DataFrame] = []
    labels = None
    for turn in range(8):
        members = _labelled(keys, labels)
        leader = members.groupBy("key").agg(
            F.min("label").alias("low"), F.max("label").alias("high"),
            F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "label")).alias("leader"),
        ).where("low < high")
        apart = written(
            members.join(leader, "key").where("label <> leader.label").select("node", F.col("leader.node").alias("to")).distinct(),
            "jaccard-open",
        )
        pairs = apart.select(F.least("node", "to").alias("a"), F.greatest("node", "to").alias("b")).distinct()
        links.append(written(_verified(pairs, sets, percent), "jaccard-links"))
        nodes = apart.select("node").distinct().count()
        discard(apart)
        # Leaders go on while they still join a good share of what is apart.
        if links[-1].count() * 10 <= nodes:
            break
        labels = connected_components(reduce(DataFrame.unionByName, links))
    return links


def _components(keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(node, component)`` of all nodes with a link, from ``keys (key, node)`` shared by several nodes."""
    dense = written(keys.groupBy("key").count().where(F.col("count") > DENSE).select("key"), "jaccard-dense")
    links = _leader_links(keys.join(dense, "key"), sets, percent)
    members = _labelled(keys, connected_components(reduce(DataFrame.unionByName, links)))
    apart = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    rest = members.join(apart, "key").join(sets.select("node", "n", "bits"), "node")
    pairs = written(_tree_pairs(rest, percent), "jaccard-pairs")
    links.append(written(_verified(pairs, sets, percent), "jaccard-links"))
    found = written(connected_components(reduce(DataFrame.unionByName, links)), "jaccard-components")
    discard(dense, pairs, *links)
    return found


def _one_key_a_group(keys: DataFrame) -> DataFrame:
    """``keys (key, node)`` without those that have just the members of another key.

    Near copies share most of their parts, so most keys tell nothing new.  Equal
    members are told by their number and 128 bits of hashes.
    """
    members = keys.groupBy("key").agg(F.count("*").alias("n"), *[F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"x{k}") for k in (1, 2)])
    return keys.join(members.groupBy("n", "x1", "x2").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _dealt_by_node(sets: DataFrame) -> DataFrame:
    """``sets`` once per node, kept on the executors' disks where joins on ``node`` need them.

    Whole sets are the bulk of the data, so they move once and not for every join.
    """
    number = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sets.repartition(number, "node").dropDuplicates(["node"]).persist(StorageLevel.DISK_ONLY)


def _listed(ids: DataFrame) -> DataFrame:
    """``ids`` marked for a broadcast join if they are few enough."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document itself included.
    """
    prints = written(fingerprints(docs, size), "jaccard-sets")
    ranges = []
    # Sets have 4.5 * (100 - percent) / (100 + percent) keys a shingle.  A range shuffles a quarter key a shingle.
    number = max(1, -(-18 * (100 - percent) // (100 + percent)))
    for k in range(number):
        # Each range reads the texts anew: the keys of all sets would take more storage than the texts.
        ranges.append(written(shared_parts(docs, size, percent, k, number), "jaccard-keys"))
    keys = written(_one_key_a_group(reduce(DataFrame.unionByName, ranges)), "jaccard-keys")
    discard(*ranges)

    chosen = prints.join(keys.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    chosen = written(chosen.select("doc_id"), "jaccard-chosen")
    sets = _dealt_by_node(shingle_sets(docs.join(_listed(chosen), "doc_id", "left_semi"), size))

    found = _components(keys, sets, percent)
    sets.unpersist()
    discard(chosen, keys)
    named = prints.select("doc_id", "n_shingles", "node").join(found, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    first = named.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its component.

    Rows without a ``doc_id`` stay.  An id with several texts stays if one of them is the first of its component.
    """
    later = jaccard_components(docs, size, percent).groupBy("doc_id").agg(
        F.min(F.col("doc_id") != F.col("component_id")).alias("later")
    )
    return docs.join(_listed(written(later.where("later").select("doc_id"), "jaccard-later")), "doc_id", "left_anti")
