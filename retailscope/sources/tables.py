"""Read the raw input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, min_partitions: int | None = None) -> DataFrame:
    """Read one Parquet table.  Spark prunes columns and pushes filters into
    the scan, so callers select only what they use.

    A scan reads each row group in one task.  ``min_partitions`` deals the
    rows of a small table over at least so many tasks, at the cost of
    shuffling it."""
    df = spark.read.parquet(table_path(data_dir, name))
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df
