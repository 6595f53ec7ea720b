"""Prepare a training corpus from the table ``documents``, stage by stage.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables, and returns a DataFrame that ``run`` writes as
Parquet and reads again.  All but the last return documents with all their
columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.llm import exact, leaks, simhash, tokens, toxicity
from retailscope.llm.tables import corpus_table
from retailscope.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the toxicity classifier finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(spark, sf_dir, docs))


def drop_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.keep_one_per_text(docs)


def drop_near_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle=3, max_distance=2)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold benchmark items."""
    return leaks.drop_leaks(docs, corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left, and the decoded text."""
    return tokens.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_equal),
    ("near duplicates", drop_near_equal),
    ("benchmark leaks", drop_leaked),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over all ``documents``; returns the result of the last."""
    docs, folder = corpus_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
