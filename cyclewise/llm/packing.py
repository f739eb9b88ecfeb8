"""Mixture-controlled packing of documents into fixed-size token sequences.

Each source is a queue with a target share of the tokens.  A document is due
when its source, served at its share, has got through the documents before it,
and documents are packed in the order in which they are due.  So no source is
ever further ahead or behind than about one document.  When a source has run
out, the others go on in their own proportions; sources without a share come last.

Blocks are stretches of that order, packed in parallel.  Each starts at the
token position that all blocks before it leave, so windows run on across blocks.

Documents are cut at window ends, so nothing is padded.  The tokens after the
last full window go to shorter sequences whose lengths are powers of two.

Defined results: a null or empty text is its end token alone; a null source is
a queue of its own; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.llm.tables import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tokens of a block, which one task packs at a time.
BLOCK_TOKENS = 1 << 22
#: Slices a block, in which the tokens of a source are summed up in parallel.
SLICES = 16
#: Runs of white space this long overflow the faster library's stack; the other one takes such texts.
BLANK_RUN = 50_000
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = (
    "doc_id long, start long, length long, tokens binary, doc_tokens long, "
    "sequence_id long, offset long, source string"
)


def byte_tokens(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte-level BPE tokens as bytes; the file writes unprintable bytes as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    return {bytes(byte[c] for c in token): n for token, n in vocabulary.items()}


class Tokenizer:
    """Ids of whole texts from a byte-level BPE file in the format of the ``tokenizers`` library.

    The merges run in ``tiktoken``, which gives the same ids in a fraction of
    the time.  That needs ids in the order of the merges, which is checked.
    Special tokens written out in a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        import tokenizers

        self.careful = tokenizers.Tokenizer.from_file(tokenizer_file)
        self.careful.encode_special_tokens = True
        with open(tokenizer_file, encoding="utf-8") as file:
            content = json.load(file)
        special = {token["content"] for token in content["added_tokens"]}
        vocabulary = {token: n for token, n in content["model"]["vocab"].items() if token not in special}
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{tokenizer_file}: token ids do not follow the merges")
        self.kind = "<u2" if max(vocabulary.values()) < 1 << 16 else "<u4"
        self.model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=byte_tokens(vocabulary), special_tokens={})

    def encode(self, text: str) -> bytes:
        if len(text) > BLANK_RUN and re.search(rf"\s{{{BLANK_RUN}}}", text):
            return np.array(self.careful.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        return np.array(self.model.encode_ordinary(text), self.kind).tobytes()


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``source``, token count ``n`` with the end token, and packed ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(tokenizer_file)
        end = np.array([end_id], tokenizer.kind).tobytes()
        for whole in batches:
            for batch in (whole.slice(k, 500) for k in range(0, len(whole), 500)):
                ids = [tokenizer.encode(text or "") + end for text in batch.column(2).to_pylist()]
                n = pa.array([len(x) // len(end) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), n, pa.array([len(end)] * len(ids), pa.int32()), pa.array(ids, pa.binary())],
                    ["doc_id", "source", "n", "width", "ids"],
                )

    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", source.alias("source"), "text").mapInArrow(
        run, "doc_id long, source string, n long, width int, ids binary"
    )


def sequence_end(position: int, total: int, size: int) -> tuple[int, int, int]:
    """``(start, end, id)`` of the sequence that holds a token position of the whole stream."""
    full = total // size * size
    if position < full:
        return position // size * size, (position // size + 1) * size, position // size
    start, number = full, total // size
    for power in (1 << k for k in reversed(range(size.bit_length()))):
        if (total - full) & power:
            if position < start + power:
                return start, start + power, number
            start, number = start + power, number + 1
    raise ValueError("position beyond the stream")


def pack_block(rows: pa.Table, plan: pa.Table, size: int) -> pa.Table:
    """Pieces of one block's documents, in packed order; ``plan`` has a row for each source in the block."""
    rows = rows.sort_by([("source", "ascending"), ("place", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    queues = {source: k for k, source in enumerate(plan["source"].to_pylist())}
    source = np.array([queues[s] for s in rows["source"].to_pylist()])
    n, ids, width = rows["n"].to_numpy(), rows["ids"], rows["width"][0].as_py()
    own, pace, last = (plan[c].to_numpy()[source] for c in ("own", "pace", "last"))
    sums = np.cumsum(n)
    heads = np.flatnonzero(np.diff(source, prepend=-1))
    before = np.repeat((sums - n)[heads], np.diff(np.append(heads, len(n))))
    # The middle of a document is what is due, so that long ones come neither early nor late.
    order = np.lexsort((source, (own + sums - before - n / 2) / pace, last))
    position, total = plan["before"][0].as_py(), plan["total"][0].as_py()
    out = []
    start, end, number = sequence_end(position, total, size)
    for row in order.tolist():
        done, tokens = 0, ids[row].as_buffer()
        while done < n[row]:
            if position == end:
                start, end, number = sequence_end(position, total, size)
            length = int(min(n[row] - done, end - position))
            piece = np.frombuffer(tokens, f"<u{width}", length, done * width).astype("<u4").tobytes()
            out.append((row, done, length, piece, number, position - start))
            done, position = done + length, position + length
    row, done, length, piece, number, offset = zip(*out)
    taken = rows.take(pa.array(row))
    return pa.table(
        {
            "doc_id": taken["doc_id"], "start": pa.array(done, pa.int64()), "length": pa.array(length, pa.int64()),
            "tokens": pa.array(piece, pa.binary()), "doc_tokens": taken["n"], "sequence_id": pa.array(number, pa.int64()),
            "offset": pa.array(offset, pa.int64()), "source": taken["source"],
        }
    )


def _due(slices: DataFrame, total: int, shares: dict[str, float]) -> Column:
    """Token position of the whole stream at which a source has got through ``own`` tokens at its ``pace``."""
    sizes = slices.where(F.col("source").isin(list(shares))).groupBy("source").agg(F.sum("tokens")).collect()
    at_share = sum(tokens for _, tokens in sizes)
    rest = at_share + F.col("own") / F.col("pace") * (total - at_share)
    if not sizes:
        return rest
    served = F.aggregate(
        F.array(*[F.array(F.lit(float(tokens)), F.lit(float(shares[source]))) for source, tokens in sizes]), F.lit(0.0),
        lambda so_far, queue: so_far + F.least(queue[0], queue[1] * F.col("own") / F.col("pace")),
    )
    return F.when(F.col("last"), rest).otherwise(served)


def _blocks(tokens: DataFrame, total: int, blocks: int, shares: dict[str, float]) -> DataFrame:
    """Where each block begins in each slice of each source: ``first`` place, tokens of the source before it, and ``tokens``."""
    places = tokens.groupBy("source", "stretch", "slice", "place").agg(F.sum("n").alias("n"))
    slices = written(places.groupBy("source", "slice").agg(F.sum("n").alias("tokens")), "packing-slices")
    up_to_here = (Window.unboundedPreceding, -1)
    by_source, by_place = Window.partitionBy("source"), Window.partitionBy("source", "slice").orderBy("place")
    share = F.lit(None).cast("double")
    if shares:
        share = F.create_map(*[F.lit(x) for k, v in shares.items() for x in (k, float(v))])[F.col("source")]
    starts = slices.select(
        F.col("source").alias("of"), F.col("slice").alias("in"), share.isNull().alias("last"),
        F.coalesce(share, F.sum("tokens").over(by_source).cast("double")).alias("pace"),
        F.coalesce(F.sum("tokens").over(by_source.orderBy("slice").rowsBetween(*up_to_here)), F.lit(0)).alias("start"),
    )
    own = F.col("start") + F.coalesce(F.sum("n").over(by_place.rowsBetween(*up_to_here)), F.lit(0))
    placed = places.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in"))).withColumn("own", own)
    block = F.least(F.floor(_due(slices, total, shares) / BLOCK_TOKENS), F.lit(blocks - 1)).cast("long")
    return placed.withColumn("block", block).groupBy("source", "stretch", "block").agg(
        F.min("place").alias("first"), F.min("own").alias("own"), F.sum("n").alias("tokens"),
        F.first("pace").alias("pace"), F.first("last").alias("last"),
    )


def pack(
    docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, shares: dict[str, float] | None = None
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ``tokens``.

    ``tokens`` are little-endian unsigned 32-bit ids.  ``shares`` gives each
    source's target proportion; without it the sources' own proportions hold,
    so that all queues run empty together.  ``size`` must be a power of two.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    tokens = written(tokenize(docs, tokenizer_file, end_id), "packing-tokens")
    total = tokens.agg(F.sum("n")).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_TOKENS))
    # A source's documents follow each other by hash, copies of a doc_id side by side.
    width = (1 << 62) // (blocks * SLICES) + 1
    tokens = tokens.withColumn("place", F.expr("shiftrightunsigned(xxhash64(doc_id), 2)"))
    tokens = tokens.withColumn("slice", F.expr(f"place div {width}")).withColumn("stretch", F.expr(f"slice div {SLICES}"))
    found = written(_blocks(tokens, total, blocks, {k: v for k, v in (shares or {}).items() if v > 0}), "packing-blocks")
    counts = found.groupBy("block", "source").agg(
        F.min("own").alias("own"), F.sum("tokens").alias("tokens"), F.first("pace").alias("pace"), F.first("last").alias("last")
    )
    before = F.sum("all").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.groupBy("block").agg(F.sum("tokens").alias("all")).select("block", F.coalesce(before, F.lit(0)).alias("before"))
    plan = written(counts.drop("tokens").join(before, "block").withColumn("total", F.lit(total).cast("long")), "packing-plan")
    begun = found.groupBy(F.col("source").alias("of"), F.col("stretch").alias("in")).agg(F.collect_list(F.struct("first", "block")).alias("begun"))
    tokens = tokens.join(begun, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("in"))).select(
        "doc_id", "source", "n", "width", "ids", "place",
        F.array_max(F.filter("begun", lambda b: b["first"] <= F.col("place")))["block"].alias("block"),
    )
    return tokens.groupBy("block").cogroup(plan.groupBy("block")).applyInArrow(
        lambda rows, queues: pack_block(rows, queues, size), PIECES
    )
