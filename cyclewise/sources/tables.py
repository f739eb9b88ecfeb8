"""Typed readers for the fleet tables stored as Parquet.

Each reader declares the schema instead of inferring it, so a column that
changes type fails at the scan and not deep inside a job.  Reads are lazy:
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclewise.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of folder ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def train_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_cycles")


def test_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_cycles")


def test_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_truth")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def unit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unit_predictions")


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_catalog")


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")
