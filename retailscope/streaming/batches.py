"""Result tables that a stream keeps up to date, batch by batch.

Every run of a batch is an attempt.  It writes to folders of its own,
``<table>/batch_id=N/attempt=<id>``, and adds a record to ``commits`` last.
Readers and later batches only see what a commit names, so an attempt that
failed half-way is ignored, and a batch that runs again counts once.

The commit also holds the state of the tables after its batch: which folders
the next batch has to read.  A batch therefore opens one commit, that of the
batch before it, and lists no older folders.

Tables that grow with every batch are kept as segments.  ``FANOUT`` segments
of one level are merged into one of the next, so there are few of them however
long the stream runs, and a row is rewritten once for each level.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FANOUT = 8
COMMIT = "batch long, state string"

Segment = dict
State = dict


def with_sized_caches(ingest: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``ingest`` for ``foreachBatch``, keeping tables in partitions that fit
    their size.

    Spark keeps a table as it was shuffled unless told otherwise.  Every later
    step of a small batch would then run and write one file for each shuffle
    partition.  The setting is made in the stream's own session."""

    def ingest_sized(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True)
        ingest(batch, batch_id)

    return ingest_sized


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """The results of independent steps of a batch, run at the same time."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def part_name(table: str, batch_id: int, attempt: str) -> str:
    """Where an attempt writes ``table``, within the output folder."""
    return os.path.join(table, f"batch_id={batch_id}", f"attempt={attempt}")


def write_part(df: DataFrame, output_dir: str, table: str, batch_id: int, attempt: str, partition_by: str | None = None) -> None:
    """Write one attempt's part of ``table`` to its new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(os.path.join(output_dir, part_name(table, batch_id, attempt)))


def commit_record(spark: SparkSession, batch_id: int, attempt: str, state: State) -> DataFrame:
    """The row that completes a batch when written to ``commits``."""
    text = json.dumps({**state, "batch": batch_id, "attempt": attempt})
    return spark.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(text).alias("state"))


def _newest(rows) -> State:
    # a batch that ran again after its commit has two, which say the same
    states = [json.loads(row["state"]) for row in rows]
    return max(states, key=lambda state: (state["batch"], state["attempt"]), default={})


def state_before(spark: SparkSession, output_dir: str, batch_id: int) -> State:
    """The state that the batch before ``batch_id`` committed; empty before
    the first."""
    if batch_id == 0:
        return {}
    path = os.path.join(output_dir, "commits", f"batch_id={batch_id - 1}")
    return _newest(spark.read.schema(COMMIT).parquet(path).collect())


def last_state(spark: SparkSession, output_dir: str) -> State:
    """The state after the last committed batch."""
    commits = spark.read.schema(COMMIT).parquet(os.path.join(output_dir, "commits"))
    return _newest(commits.where(F.col("batch") == commits.agg(F.max("batch")).scalar()).collect())


def add_segment(segments: list[Segment], new: Segment, merge: Callable[[list[Segment], int], Segment]) -> list[Segment]:
    """``segments`` with a ``new`` one, merged where a level is full.
    ``merge`` writes some segments, oldest first, as one of the given level."""
    segments = [*segments, {**new, "level": 0}]
    level = 0
    while len(full := [s for s in segments if s["level"] == level]) >= FANOUT:
        level += 1
        merged = {**merge(full, level), "level": level}
        segments = [s for s in segments if s["level"] > level - 1] + [merged] + [s for s in segments if s["level"] < level - 1]
    return segments
