"""Removal of lines that many documents share.

Lines are exploded with their positions, normalised and hashed.  Distinct
documents are counted per hash.  Lines over the threshold are dropped
everywhere but in the largest ``doc_id`` that holds them, and each text is
put together again by position.

Defined results: a null or empty text is one empty line and stays as it is;
repeated rows of one ``doc_id`` count as one document and lose the same
lines (ids are taken to name one text each); all columns of the input are kept, and ``n_lines`` and ``n_dropped``
replace columns of that name.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cyclewise.llm.tables import written
from cyclewise.llm.words import WHITE_SPACE

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lines at most that are treated as very common, and tasks that share the holders of each.
HOT_KEYS = 1000
SALTS = 64


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id``, ``key`` and positions ``at`` of each distinct line of ``min_chars`` code points or more.

    The key is a 128-bit hash of the line without white space at its ends and with ``A-Z`` lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, places = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found: dict[bytes, list[int]] = {}
                # bytes.lower() changes A-Z only
                for at, line in enumerate((text.as_buffer().to_pybytes() if text.is_valid else b"").lower().split(b"\n")):
                    if len(line) >= min_chars:
                        line = line.strip(WHITE_SPACE)
                        if len(line) >= min_chars and (line.isascii() or len(line.decode("utf-8", "replace")) >= min_chars):
                            found.setdefault(xxhash.xxh3_128_digest(line), []).append(at)
                ids += [doc_id] * len(found)
                keys += found.keys()
                places += found.values()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(places, pa.list_(pa.int32()))],
                ["doc_id", "key", "at"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, key binary, at array<int>")


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    out = []
    for value, places in zip(text, dropped):
        if value is not None and places is not None:
            gone = set(places.tolist())
            value = "\n".join(line for at, line in enumerate(value.split("\n")) if at not in gone)
        out.append(value)
    return pd.Series(out, dtype=object)


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``, plus ``n_lines`` (before) and ``n_dropped``."""
    lines = line_keys(docs, min_chars)
    shared = written(
        lines.groupBy("key").agg(F.count_distinct("doc_id").alias("holders"), F.max("doc_id").alias("keeper")).where(F.col("holders") >= min_docs),
        "shared-lines",
    )
    # Fewer than HOT_KEYS lines can have more than this share of all holders.  Theirs are dealt out over SALTS tasks.
    total = shared.agg(F.sum("holders")).first()[0] or 0
    hot = F.col("holders") > total // HOT_KEYS + 1
    salts = F.when(hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    common = F.broadcast(shared.where(hot).select("key", F.lit(SALTS).alias("salts")))
    salted = lines.join(common, "key", "left").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.coalesce("salts", F.lit(1))).cast("int"))
    dropped = (
        salted.join(shared.select("key", "keeper", F.explode(salts).alias("salt")), ["key", "salt"]).where("doc_id <> keeper").groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("__dropped"))
        .withColumnRenamed("doc_id", "__doc_id")
    )
    joined = docs.join(dropped, docs["doc_id"] == F.col("__doc_id"), "left")
    # Only texts that lose lines travel to Python.
    changed = _without(F.when(F.col("__dropped").isNotNull(), docs["text"]), F.col("__dropped"))
    return joined.withColumns(
        {
            "n_lines": F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)).cast("long") + 1,
            "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
            "text": F.when(F.col("__dropped").isNotNull(), changed).otherwise(docs["text"]),
        }
    ).drop("__dropped", "__doc_id")
