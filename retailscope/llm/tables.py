"""Steps shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.session import checkpoint_base
from retailscope.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint
    folder, so that later jobs read it back even after executors are lost."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def row_key() -> Column:
    """The id of a document with a hash of its text.  It tells rows apart that
    repeat an id with another text, and orders rows by id first."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def by_row(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with the row key as the id."""
    return docs.select(row_key().alias("doc_id"), "text")


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is a ``doc_id`` of ``dropped``; all
    columns stay as they are."""
    keys = dropped.select(F.col("doc_id").alias("dropped row key")).distinct()
    return docs.join(keys, row_key() == F.col("dropped row key"), "left_anti")
