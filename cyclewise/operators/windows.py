"""Skew-safe ordered positions and trailing row windows per key.

A plain ``Window.partitionBy("unit")`` puts every row of a unit into one
task.  One fleet-leader engine can hold a large share of all rows, so that
task would hold a large share of the data.  These operators split each key's
rows into blocks of ``block`` consecutive order values instead:

1. One shuffle on ``(key, block)``.  Copies are dropped inside it, and rows
   are numbered within their block.
2. A small table with one row per ``(key, block)`` gives every block its
   first position (a prefix sum of block sizes) and the key's highest order
   value.  It is joined back on ``(key, block)``; the rows stay where they are.
3. A trailing frame of ``n`` rows that fits inside its block is computed in
   place.  Only the first ``n - 1`` rows of each later block need rows from
   earlier blocks.  Those rows and the ``n - 1`` rows before them are sent
   again, grouped by target block.  That side shuffle carries at most
   ``2(n - 1)`` rows per block.

No task ever holds more than one block of one key, whatever the skew.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The trailing frames are computed in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK = 1 << 16

_BLK = "_blk"
_N = "_blk_rows"
_START = "_blk_start"
_END = "_blk_end"
_NEXT = "_blk_next"
_POS = "_pos"
_AT = "_at"
_LAST = "_key_last"
_TGT = "_target_blk"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _block_of(order: str, block: int) -> Column:
    return F.floor(F.col(order) / F.lit(block)).cast("long")


def _by_block(df: DataFrame, keys: list[str], order: str, block: int) -> DataFrame:
    """Hash-partition rows by ``(key, block)`` into ``spark.sql.shuffle.partitions`` parts.

    The count is explicit because the windows after this shuffle are heavy
    per row: sizing the stage by shuffle bytes (as adaptive coalescing does)
    would squeeze small-byte, high-compute data into too few tasks.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(_BLK, _block_of(order, block)).repartition(parts, *keys, _BLK)


def _attach_blocks(rows: DataFrame, blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Join the per-block table onto rows already partitioned by ``(key, block)``.

    A shuffled hash join built on the block table keeps the rows in their
    partitions and sort order; only the block table (one row per block) is
    shuffled.  Neither side is broadcast: the block table grows with the
    number of units, and the rows are the bulk of the data.
    """
    return rows.join(blocks.hint("shuffle_hash"), [*keys, _BLK])


def _block_table(x: DataFrame, keys: list[str], order: str, reach: int, dedupe: bool) -> DataFrame:
    """Per ``(key, block)``: size, first and last position, and key's highest order.

    ``_blk_next`` lists the following blocks whose first position lies within
    ``reach`` rows after this block's end; their first rows need context rows
    from here.
    """
    if dedupe:
        x = x.dropDuplicates([*keys, _BLK, order])
    blocks = x.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias(_N), F.max(order).alias("_blk_last"))
    wk = Window.partitionBy(*keys).orderBy(_BLK)
    blocks = blocks.withColumn(
        _START,
        F.coalesce(F.sum(_N).over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.lit(1),
    )
    blocks = blocks.withColumn(_END, F.col(_START) + F.col(_N) - F.lit(1))
    blocks = blocks.withColumn(_LAST, F.max("_blk_last").over(Window.partitionBy(*keys)))
    if reach > 0:
        following = F.collect_list(F.struct(F.col(_BLK).alias("b"), F.col(_START).alias("s"))).over(
            wk.rowsBetween(1, reach)
        )
        blocks = blocks.withColumn(
            _NEXT, F.filter(following, lambda e: e["s"] <= F.col(_END) + F.lit(reach))
        )
    return blocks.drop("_blk_last", _N)


def _numbered(rows: DataFrame, blocks: DataFrame, keys: list[str], order: str, dedupe: bool) -> DataFrame:
    """Rows shuffled by ``(key, block)`` with ``_pos``, block bounds and ``_key_last``, for the blocks of ``blocks``.

    Copies lie side by side once a block is sorted for numbering, so they are dropped there.
    """
    wb = Window.partitionBy(*keys, _BLK).orderBy(order)
    x = _attach_blocks(rows, blocks, keys)
    if not dedupe:
        return x.withColumn(_POS, F.col(_START) - F.lit(1) + F.row_number().over(wb))
    x = x.withColumns({_POS: F.col(_START) - F.lit(1) + F.dense_rank().over(wb), "_before": F.lag(order).over(wb)})
    return x.filter(F.col("_before").isNull() | (F.col("_before") != F.col(order))).drop("_before")


def ordinal_positions(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    position: str = "position",
    block: int = DEFAULT_BLOCK,
    dedupe: bool = False,
) -> DataFrame:
    """Add ``position``: the 1-based rank of ``order`` within ``key``.

    ``order`` must be unique within a key (set ``dedupe`` to drop exact copies
    first).  The result is the same however the input is stored or split.
    """
    keys = _keys(key)
    rows = _by_block(df, keys, order, block)
    x = _numbered(rows, _block_table(rows, keys, order, 0, dedupe), keys, order, dedupe)
    return x.withColumnRenamed(_POS, position).drop(_BLK, _START, _END, _LAST)


def _merged(size: int, left: tuple[np.ndarray, np.ndarray], more: int, right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sum of squared deviations of every ``size`` rows with the ``more`` rows after them."""
    rows = right[0].shape[1] - size
    mean, spread = (x[:, :rows] for x in left)
    apart = right[0][:, size:] - mean
    share = more / (size + more)
    return mean + apart * share, spread + right[1][:, size:] + apart * apart * (size * share)


def _moments(x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sum of squared deviations of every ``n`` neighbouring values of each line of ``x``; NaN if one is NaN.

    Frames of 1, 2, 4 .. rows are merged pairwise, so the work grows with the logarithm of ``n``,
    equal values have exactly no spread, and a far-off value harms only the frames that hold it.
    """
    part, size = (x, np.zeros_like(x)), 1
    out, done = None, 0
    while True:
        if n & size:
            out = part if out is None else _merged(done, out, size, part)
            done += size
        if done == n:
            return out
        part, size = _merged(size, part, size, part), 2 * size


def _frames(count: int, n: int, keep: list[str], names: list[str]):
    """The ``mapInArrow`` function behind :func:`_rolling`; the last ``n - 1`` rows of a batch are kept for the next one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.full((count, n - 1), np.nan)
        for batch in batches:
            x = np.stack([batch.column(f"_x{i}").to_numpy(zero_copy_only=False) for i in range(count)])
            x = np.concatenate([before, x], axis=1)
            before = x[:, x.shape[1] - (n - 1) :]
            mean, spread = _moments(x, n)
            std = np.sqrt(spread / (n - 1)) if n > 1 else np.full_like(mean, np.nan)  # a sample std needs two values
            short = batch.column(_AT).to_numpy() < n - 1
            stats = [pa.array(line, mask=short | np.isnan(line)) for pair in zip(mean, std) for line in pair]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *stats], [*keep, *names])

    return run


def _rolling(rows: DataFrame, part: list[str], order: str, cols: Sequence[str], n: int, keep: list[str]) -> DataFrame:
    """Trailing ``n``-row mean and sample std of ``cols`` along ``order`` within ``part``, beside the columns ``keep``.

    ``_at`` numbers the rows of each ``part`` from 0 and stems from a window over it, so they lie
    together.  A frame that would reach beyond them gives null.
    """
    inputs = [F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]
    ordered = rows.sortWithinPartitions(*part, order).select(*keep, *inputs, _AT)
    stats = [T.StructField(c, T.DoubleType()) for c in _stat_names(cols)]
    kept = [T.StructField(f.name, f.dataType) for f in ordered.select(*keep).schema]
    return ordered.mapInArrow(_frames(len(cols), n, keep, _stat_names(cols)), T.StructType([*kept, *stats]))


def _stat_names(cols: Sequence[str]) -> list[str]:
    names = []
    for c in cols:
        names += [f"{c}_mean", f"{c}_std"]
    return names


def trailing_window_stats(
    df: DataFrame,
    cols: Sequence[str],
    n: int,
    key: str | Sequence[str] = "unit",
    order: str = "time",
    carry: Sequence[str] = (),
    block: int = DEFAULT_BLOCK,
    dedupe: bool = True,
    last_name: str | None = None,
) -> DataFrame:
    """Trailing mean and sample std of ``cols`` over the ``n`` rows ending at each row.

    The frame counts rows in ``order`` within ``key``; gaps in ``order`` do not
    widen it.  ``<c>_mean`` and ``<c>_std`` are null unless all ``n`` rows exist
    and are non-null for ``c``.  Output columns: the keys, ``order``, ``carry``,
    then the two statistics per column; ``last_name``, if given, holds the
    key's highest ``order`` value.
    """
    keys = _keys(key)
    reach = n - 1
    rows = _by_block(df, keys, order, block)
    blocks = _block_table(rows, keys, order, reach, dedupe)
    x = _numbered(rows, blocks, keys, order, dedupe)

    out_cols = [*keys, order, *carry]

    # Frames that lie inside their own block, and every row of a key's first block.
    stat_names = _stat_names(cols)
    inside = (F.col(_POS) - F.col(_START) >= F.lit(reach)) | (F.col(_START) == F.lit(1))
    tail_cols = [_LAST] if last_name else []
    marked = x.withColumn("_inside", inside).withColumn(_AT, F.col(_POS) - F.col(_START))
    interior = _rolling(marked, [*keys, _BLK], order, cols, n, [*out_cols, *tail_cols, _BLK, "_inside"]).filter(
        "_inside"
    )
    if last_name:
        interior = interior.withColumnRenamed(_LAST, last_name)
    result_cols = [*out_cols, *stat_names, *([last_name] if last_name else [])]
    if reach == 0:
        return interior.select(*result_cols)

    # First rows of later blocks: recompute them from the rows around the block start.
    # Keys with a single block, the usual case, have none and are left out before they are sorted.
    x = _numbered(rows, blocks.filter((F.col(_START) > F.lit(1)) | (F.size(_NEXT) > 0)), keys, order, dedupe)
    own = F.when(
        (F.col(_START) > F.lit(1)) & (F.col(_POS) - F.col(_START) < F.lit(reach)),
        F.array(F.col(_BLK)),
    ).otherwise(F.array().cast("array<long>"))
    earlier = F.transform(
        F.filter(F.col(_NEXT), lambda e: e["s"] <= F.col(_POS) + F.lit(reach)), lambda e: e["b"]
    )
    near_edge = (F.col(_POS) - F.col(_START) < F.lit(reach)) | (F.col(_END) - F.col(_POS) < F.lit(reach))
    ctx = (
        x.filter(near_edge)
        .withColumn(_TGT, F.explode(F.concat(own, earlier)))
    )
    at = F.row_number().over(Window.partitionBy(*keys, _TGT).orderBy(_POS)) - 1
    ctx = ctx.withColumn("_own", F.col(_BLK) == F.col(_TGT)).withColumn(_AT, at)
    edge = _rolling(ctx, [*keys, _TGT], _POS, cols, n, [*out_cols, *tail_cols, _TGT, _POS, "_own"]).filter("_own")
    if last_name:
        edge = edge.withColumnRenamed(_LAST, last_name)
    return interior.select(*result_cols).unionByName(edge.select(*result_cols))


def with_key_last(
    df: DataFrame,
    key: str | Sequence[str],
    order: str,
    last_name: str,
    block: int = DEFAULT_BLOCK,
    dedupe: bool = True,
) -> DataFrame:
    """Add ``last_name``: the highest ``order`` value of the row's key.

    One shuffle on ``(key, block)`` drops copies; the per-key maximum comes
    from a small per-block table joined back on ``(key, block)``, so the
    rows are not shuffled a second time by key alone.
    """
    keys = _keys(key)
    x = _by_block(df, keys, order, block)
    if dedupe:
        x = x.dropDuplicates([*keys, _BLK, order])
    blocks = x.groupBy(*keys, _BLK).agg(F.max(order).alias("_blk_last"))
    blocks = blocks.select(
        *keys, _BLK, F.max("_blk_last").over(Window.partitionBy(*keys)).alias(last_name)
    )
    return _attach_blocks(x, blocks, keys).drop(_BLK)
