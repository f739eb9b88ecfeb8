"""Intermediate tables, connected components and id helpers shared by the text operators."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclewise.session import run_folder

#: While a table is written: shuffle files go with their job, and Arrow batches stay small however long the texts are.
WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The shuffle files behind the table are freed as soon as it is written.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    before = {key: spark.conf.get(key) for key in WHILE_WRITING}
    for key, value in WHILE_WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables that ``written`` returned, once everything that reads them is written itself."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Alternates large-star and small-star steps, each an aggregation and a
    join, until the edges no longer change.  The edge count never grows
    beyond the input, and no component is gathered in one task.
    """
    current = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job
    )
    state = None
    while True:
        count, digest = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (count, digest) == state or not count:
            return current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            ).groupBy("node").agg(F.min("component").alias("component"))
        state = (count, digest)
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        last, current = current, written(
            small.select("a", F.col("m").alias("b"))
            .unionByName(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
            .distinct(),
            job,
        )
        discard(last)
