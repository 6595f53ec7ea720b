"""Bounded samples of labelled documents for training."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column | str, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled documents as ``text`` and ``label``, chosen by
    a hash of their ids and so alike for every run.  Null labels and ids do
    not count; a null text is empty."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = chosen.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # no more than ``rows`` short rows, whatever the size of the tables
    picked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    return picked.toPandas().sort_values(["doc_id", "text"], ignore_index=True).head(rows)[["text", "label"]]
