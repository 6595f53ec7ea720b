"""Token ids and round trips of all documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.bpe import Bpe, count_tokens
from retailscope.llm.tables import corpus_table

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def encoded(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` (packed ids) and ``decoded`` text of each row.
    Null texts count as empty; other columns are not read."""
    bpe = Bpe(docs.sparkSession, tokenizer or tokenizer_file())
    return docs.select("doc_id", bpe.round_trip("text").alias("coded")).select("doc_id", "coded.*")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of all ``documents``, with SHA-256 digests of their
    packed ids and of the text that they decode to."""
    return encoded(corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        count_tokens("tokens").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
