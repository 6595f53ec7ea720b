"""Put documents into shards of nearly equal size.

Documents with equal texts form one group and stay together.  Groups are
dealt by Karmarkar-Karp differencing: every group starts as a partition of
its own with one filled and otherwise empty shards; the two partitions with
the largest spread are combined in opposite order, largest with smallest,
until one is left.  The work is done in blocks of groups; each block ends as
one partition, and the blocks' partitions are differenced in turn.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.llm.tables import corpus_table, settled

#: Groups that one block differences.
BLOCK = 20_000
#: Rows that are numbered together within a shard, on average.
NUMBERED = 50_000


def difference(sizes: np.ndarray) -> np.ndarray:
    """Combine partitions, given as rows of shard sizes, into one.

    Returns for each row and column the shard that this part goes to.
    """
    rows, shards = sizes.shape
    heap, merged = [], []
    for i, row in enumerate(sizes.tolist()):
        order = sorted(range(shards), key=lambda s, row=row: -row[s])
        heap.append((row[order[-1]] - row[order[0]], i, [row[s] for s in order], [(i, order)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, first, large, _ = heapq.heappop(heap)
        _, second, small, _ = heap[0]
        total = [a + b for a, b in zip(large, reversed(small), strict=True)]
        order = sorted(range(shards), key=lambda s, total=total: -total[s])
        merged.append((first, second, order))
        total = [total[s] for s in order]
        heapq.heapreplace(heap, (total[-1] - total[0], rows + len(merged) - 1, total, None))
    # walk the combinations back: where each partition's sorted shards end up
    place = {heap[0][1]: list(range(shards))} if heap else {}
    for number in range(len(merged) - 1, -1, -1):
        first, second, order = merged[number]
        ends = place.pop(rows + number)
        goes = [0] * shards
        for rank, shard in enumerate(order):
            goes[shard] = ends[rank]
        place[first], place[second] = goes, goes[::-1]
    out = np.empty((rows, shards), np.int64)
    for i in range(rows):
        out[i, np.argsort(-sizes[i], kind="stable")] = place[i]
    return out


def assign_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Shard of each group: ``key`` and ``shard`` for ``key`` and ``bytes``."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), BLOCK):
                part = rows.iloc[start : start + BLOCK].copy()
                alone = np.zeros((len(part), shards), np.int64)
                alone[:, 0] = part["bytes"]
                yield part.assign(bin=difference(alone)[:, 0], block=part["key"].iloc[0])

    dealt = settled(groups.select("key", "bytes").mapInPandas(blocks, "key string, bytes long, bin long, block string"))
    # one row of shard sizes per block: as many as groups / BLOCK
    sums = dealt.groupBy("block").pivot("bin", list(range(shards))).sum("bytes").fillna(0).toPandas()
    goes = difference(sums.drop(columns="block").to_numpy(np.int64)) if len(sums) else np.zeros((0, shards))
    table = [(b, s, int(goes[i, s])) for i, b in enumerate(sums["block"]) for s in range(shards)]
    to = groups.sparkSession.createDataFrame(table, "block string, bin long, shard int")
    return dealt.join(to, ["block", "bin"]).select("key", "shard")


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard and place of every document, with nearly equal bytes per shard.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one),
    ``text_crc32``, ``shard`` and ``slot``, which counts the rows of a shard
    from 0.  Equal texts share a shard, so one text that makes up more than a
    shard's part of all bytes makes that shard larger.  Null texts count as
    empty; null and repeated ids keep their rows.  Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = settled(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.sha2(text, 256).alias("key"),
        )
    )
    placed = rows.join(assign_groups(rows.groupBy("key").agg(F.sum("size").alias("bytes")), shards), "key")
    cells = max(1, rows.count() // (shards * NUMBERED))
    placed = settled(placed.withColumn("cell", F.pmod(F.xxhash64("doc_id", "key"), F.lit(cells))))
    return number_rows(placed).select("doc_id", "size", "text_crc32", "shard", "slot")


def number_rows(placed: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 as ``slot``: cell after cell,
    and within a cell by ``doc_id``."""
    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "key")
    numbered = placed.withColumn("nth", F.row_number().over(within))
    return numbered.join(offsets, ["shard", "cell"]).withColumn("slot", (F.col("offset") + F.col("nth") - 1).cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in eight shards of nearly equal bytes."""
    return balanced_shards(corpus_table(spark, data_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
