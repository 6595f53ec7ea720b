"""Exact duplicates by an exchange of compressed fingerprints.

Two texts are equal when they are identical without white space.  Every part
of the data sorts the 64-bit fingerprints of its texts and sends them, as
Golomb-coded differences, to the owners of their value ranges.  An owner
answers each part with one bit per fingerprint: whether it was seen more than
once.  Only texts with that bit set travel on, and are grouped by the text
itself, which compares their bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.tables import by_row, corpus_table, row_key, settled, without_rows

#: Fingerprints that one owner handles, on average.
PER_OWNER = 100_000


def golomb_encode(values: np.ndarray) -> tuple[int, int, bytes]:
    """Sorted distinct unsigned 64-bit values as their first value, a width
    and the Golomb-Rice codes of their differences.  The low ``width`` bits of
    all differences come last, in binary; their upper parts come first, each
    as so many ones and a zero."""
    gaps = np.diff(values, prepend=values[:1])
    width = max(0, (int(values[-1] - values[0]) // len(values)).bit_length() - 1)
    upper = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.ones(int(upper.sum()) + len(upper), np.uint8)
    unary[np.cumsum(upper + 1) - 1] = 0
    places = np.arange(width, dtype=np.uint64)
    lower = (gaps[:, None] >> places & np.uint64(1)).astype(np.uint8)
    return int(values[0]), width, np.packbits(np.concatenate([unary, lower.ravel()])).tobytes()


def golomb_decode(first: int, width: int, coded: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``golomb_encode`` packed."""
    bits = np.unpackbits(np.frombuffer(coded, np.uint8))
    ends = np.flatnonzero(bits[: 3 * count] == 0)[:count]
    upper = np.diff(ends, prepend=-1) - 1
    lower = bits[ends[-1] + 1 :][: count * width].reshape(count, width).astype(np.uint64)
    gaps = (upper.astype(np.uint64) << np.uint64(width)) + (lower << np.arange(width, dtype=np.uint64)).sum(
        axis=1, dtype=np.uint64
    )
    return np.uint64(first) + np.cumsum(gaps, dtype=np.uint64)


def without_white_space(text: Column | str) -> Column:
    """The text that decides equality; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def repeated_prints(facts: DataFrame) -> DataFrame:
    """The rows of ``facts`` (``part``, ``print`` and more) whose fingerprint
    occurs in more than one row, by the exchange of compressed fingerprints."""
    owners = max(1, -(-facts.count() // PER_OWNER))

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(rows["print"].to_numpy().view(np.uint64), return_counts=True)
        owner = ((values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        out = []
        for own in np.unique(owner):
            mine = owner == own
            first, width, coded = golomb_encode(values[mine])
            twice = np.packbits(counts[mine] > 1).tobytes()
            out.append((int(own), int(rows["part"].iloc[0]), str(first), width, int(mine.sum()), coded, twice))
        return pd.DataFrame(out, columns=["owner", "part", "first", "width", "count", "coded", "twice"])

    def answer(messages: pd.DataFrame) -> pd.DataFrame:
        sent = [golomb_decode(int(m.first), m.width, m.coded, m.count) for m in messages.itertuples(name="Message")]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        often = values[counts > 1]
        bits = [
            np.packbits(np.isin(s, often) | np.unpackbits(np.frombuffer(t, np.uint8), count=len(s)).astype(bool)).tobytes()
            for s, t in zip(sent, messages["twice"], strict=True)
        ]
        return messages[["part", "owner", "count"]].assign(bits=bits)

    def receive(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("owner")
        bits = [
            np.unpackbits(np.frombuffer(b, np.uint8), count=n)
            for b, n in zip(answers["bits"], answers["count"], strict=True)
        ]
        _, place = np.unique(rows["print"].to_numpy().view(np.uint64), return_inverse=True)
        return rows[np.concatenate(bits).astype(bool)[place]]

    messages = facts.groupBy("part").applyInPandas(
        send, "owner long, part long, first string, width int, count long, coded binary, twice binary"
    )
    answers = messages.groupBy("owner").applyInPandas(answer, "part long, owner long, count long, bits binary")
    return facts.groupBy("part").cogroup(answers.groupBy("part")).applyInPandas(receive, facts.schema)


def exact_groups(docs: DataFrame) -> DataFrame:
    """Which documents are equal but for white space, and which one stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (of equal
    texts the one with the most characters in its original text, then the
    smallest id), ``group_size``, ``kept`` and ``text_sha256`` of the text
    without white space.  Null texts count as empty, and all empty texts are
    equal.  A null id sorts first.  Of rows that repeat both id and text all
    are marked as kept.  Other columns are not read.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    plain = plain.select("doc_id", F.length("text").alias("points"), without_white_space("text").alias("plain"))
    facts = settled(
        plain.select(
            "doc_id",
            F.xxhash64("plain").alias("print"),
            F.sha2("plain", 256).alias("text_sha256"),
            F.spark_partition_id().cast("long").alias("part"),
        )
    )
    prints = facts.select("part", F.xxhash64("doc_id").alias("row"), "print")
    suspects = repeated_prints(prints).select("row").distinct()
    groups = (
        plain.join(suspects, F.xxhash64("doc_id") == F.col("row"), "left_semi")
        .groupBy("plain")
        .agg(F.min(F.struct(-F.col("points"), "doc_id")).alias("best"), F.count("*").alias("size"))
        .select(F.sha2("plain", 256).alias("text_sha256"), F.col("best.doc_id").alias("best_id"), "size")
        .where("size > 1")
    )
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("best_id"))
    return facts.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def keep_one_per_text(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document that stays of each group of equal
    texts.  All columns stay as they are.  Rows that repeat an id with another
    text are judged on their own, and of rows that repeat both one stays.  A
    missing id sorts first."""
    groups = settled(exact_groups(by_row(docs)))
    repeated = groups.where("kept and group_size > 1").groupBy("doc_id").count().where("count > 1")
    repeated = settled(repeated.select("doc_id"))
    kept = without_rows(docs, groups.where("not kept"))
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated.withColumnRenamed("doc_id", "repeated row key"), row_key() == F.col("repeated row key"), "left_semi")
    return without_rows(kept, repeated).unionByName(again.dropDuplicates(["doc_id", "text"]))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all ``documents``, and which one stays."""
    return exact_groups(corpus_table(spark, data_dir, "documents"))
