"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per bit of its shingles' hashes: 1 where more than
half of the hashes have it.  Fingerprints that differ in few bits are found
by covering locality-sensitive hashing.  The 64 bit positions are spread over
the non-zero vectors of a small binary space; each further vector gives a
mask of the positions whose vector has an odd inner product with it.  However
the differing bits lie, some mask leaves all of them out, so every pair
within the radius agrees on that mask.  No pair can be missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm.components import connected_components
from retailscope.llm.tables import by_row, corpus_table, settled, without_rows

BITS = 64
SEED = 42
#: Hashes whose bits are counted at once.
BLOCK = 1 << 15


def text_fingerprint(text: bytes, shingle: int) -> int:
    """Fingerprint of one UTF-8 text: A-Z lowered, words split at ASCII white
    space, ``shingle`` words joined by a space and hashed with XXH64.  A text
    of fewer words is one shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1)[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    values = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = sum(
        np.unpackbits(values[i : i + BLOCK], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for i in range(0, len(values), BLOCK)
    )
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Signed 64-bit fingerprint of a text column; null reads as empty."""

    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint((t.as_py() or "").encode(), shingle) for t in column), pa.int64())

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bit positions are left out by one."""
    vectors = range(1, 2 ** (radius + 1))
    spread = [vectors[bit % len(vectors)] for bit in range(BITS)]
    return [sum(1 << bit for bit in range(BITS) if (spread[bit] & v).bit_count() % 2) for v in vectors]


def signed(value: int) -> int:
    return value - 2**BITS if value >= 2 ** (BITS - 1) else value


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the fingerprints (column
    ``print``) with at most ``max_distance`` differing bits.

    ``max_distance`` is 0 or 2.  Fingerprints that share a masked value with
    another one are candidates.  Their distance is then checked without
    listing pairs: two fingerprints differ in at most two bits exactly when
    flipping at most one bit of each makes them equal.  At most 65
    fingerprints can meet in one such value, and each is linked to the
    smallest of them, so no group grows with the data.
    """
    if max_distance not in (0, 2):
        raise ValueError("max_distance must be 0 or 2")
    distinct = settled(prints.select("print").where("print is not null").distinct())
    if max_distance == 0:
        return distinct.select(F.col("print").alias("a"), F.col("print").alias("b"))
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(max_distance)])
    tables = distinct.select("print", F.posexplode(masks).alias("mask_no", "mask")).select(
        "print", "mask_no", F.col("print").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = tables.groupBy("mask_no", "key").agg(F.count("*").alias("n")).where("n > 1")
    candidates = tables.join(shared, ["mask_no", "key"], "left_semi").select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(signed(1 << bit)) for bit in range(BITS)])
    meeting = (
        candidates.select("print", F.explode(flips).alias("flip"))
        .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("key"))
        .agg(F.collect_set("print").alias("prints"))
        .where(F.size("prints") > 1)
    )
    return meeting.select(F.explode("prints").alias("a"), F.array_min("prints").alias("b")).where("a <> b").distinct()


def near_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``print`` and ``component_id``: the smallest id among
    the documents reachable over links of at most ``max_distance`` bits.
    Null and empty texts have fingerprint 0 and link like any other.  Rows
    that repeat an id each keep their row.  A null id counts only where a
    whole group has none.  Other columns are not read.
    """
    prints = settled(docs.select("doc_id", fingerprint("text", shingle).alias("print")))
    roots = connected_components(near_links(prints, max_distance))
    lowest = prints.groupBy("print").agg(F.min("doc_id").alias("low"))
    rooted = settled(
        lowest.join(roots, lowest["print"] == roots["node"], "left").select(
            "print", "low", F.coalesce("root", "print").alias("root")
        )
    )
    groups = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the document of smallest id of each near-duplicate
    group.  All columns stay as they are.  Rows that repeat an id with another
    text are judged on their own; rows that repeat both stay or go together.
    A missing id sorts first."""
    return without_rows(docs, near_groups(by_row(docs), shingle, max_distance).where("doc_id <> component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: three-word shingles, links
    at two or fewer differing bits.  Returns ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``."""
    groups = near_groups(corpus_table(spark, data_dir, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
