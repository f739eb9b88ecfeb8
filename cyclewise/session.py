"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are planned for.

    AQE re-plans joins at runtime (broadcast when a side proves small, skew
    splits otherwise) and coalesces small shuffle partitions.
    """
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming state, changelog tables and lineage cuts live below it.  On a
    cluster the setting must name storage every executor can reach, and it
    is required.  Only a single-machine ``local`` session without the
    setting gets a fresh folder of its own, recorded in the session.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at shared storage that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="cyclewise-")
        spark.conf.set(CHECKPOINT_KEY, root)
    return root.rstrip("/")


def ensure_spark_checkpoint_dir(spark: SparkSession) -> str:
    """Register the shared folder for ``DataFrame.checkpoint`` and model fits."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
