"""Incremental ingest of landing web order files with Structured Streaming.

Web order files land in a folder over time.  Each landed file is stored as
a Parquet file of its lines with the columns ``source_file``, ``line_no``,
``landed_at`` and ``line`` (the same layout as the ``web_order_lines``
table).  A file stream reads the folder in landing order, a few files per
micro-batch, and every batch is cleaned exactly as the batch job cleans web
orders.  The ingest keeps these tables below ``output_dir``:

``orders``
    the cleaned orders each batch appended: the first record of each order
    id not already written, by ``(landed_at, source_file, line_no)``;
``order_ids``
    an index of the ids written so far, in blocks of neighbouring ids;
``monthly_sales``
    per batch, total sales per calendar month of all orders written so far;
``customer_deltas``
    per batch, total sales per customer name of the orders it appended;
``customer_totals``
    every ``SNAPSHOT_EVERY`` batches, total sales per customer name of all
    orders written so far (the last snapshot plus the deltas since);

and ``commits``, written last, which marks a batch complete (see
``retailscope.streaming.batches``).  A batch's work is proportional to the
batch, except for the periodic snapshot and merges of the index: it looks up
earlier orders only in the blocks of ids that it touches.

Exactly-once: the stream's checkpoint records which files each batch read,
and a restarted query re-runs an unfinished batch with the same files.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailscope.operators.customers import spending_tier
from retailscope.operators.reports import descending
from retailscope.plans.web import clean_lines
from retailscope.schemas import WEB
from retailscope.streaming.batches import (
    Segment,
    State,
    add_segment,
    commit_record,
    last_state,
    part_name,
    state_before,
    together,
    with_sized_caches,
)
from retailscope.streaming.batches import write_part as _write

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Customer totals are compacted into a full snapshot every this many batches.
SNAPSHOT_EVERY = 10
# Broadcast a batch's order ids to the history scan up to this many ids
# (8 bytes each); larger batches shuffle them instead.
BROADCAST_IDS = 2_000_000
# Neighbouring order ids in a block of the index.  Most ids of a batch are new
# and close together, so a batch touches few blocks.
BLOCK_IDS = 1 << 20

PARTS = [
    T.StructField("batch_id", T.IntegerType(), True),
    T.StructField("attempt", T.StringType(), True),
]
TOTAL = T.StructField("total_sales", T.DecimalType(20, 2), True)
# Columns of each result table; batch id and attempt come from the folders.
TABLES = {
    "orders": list(WEB.typed_schema().fields),
    "order_ids": [T.StructField("order_id", T.IntegerType(), True)],
    "monthly_sales": [T.StructField("month", T.IntegerType(), True), TOTAL],
    "customer_totals": [T.StructField("customer_name", T.StringType(), True), TOTAL],
    "customer_deltas": [T.StructField("customer_name", T.StringType(), True), TOTAL],
}


def _read(spark: SparkSession, output_dir: str, table: str, *parts: str) -> DataFrame:
    """Rows of a result table: those of ``parts`` of it, or all with their
    ``batch_id`` and ``attempt``."""
    if parts:
        schema = T.StructType(TABLES[table])
        return spark.read.schema(schema).parquet(*(os.path.join(output_dir, part) for part in parts))
    return spark.read.schema(T.StructType(TABLES[table] + PARTS)).parquet(os.path.join(output_dir, table))


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 20) -> DataFrame:
    """Stream of web order lines from the files landing in ``landing_dir``,
    oldest first, at most ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def _block(order_id: str, block_ids: int) -> Column:
    """The block of the index that holds an order id; NULL has its own."""
    return F.coalesce(F.floor(F.col(order_id) / block_ids), F.lit(-1)).cast("long")


def _not_seen(orders: DataFrame, seen: DataFrame, broadcast_limit: int) -> DataFrame:
    """The batch's orders whose id is not among ``seen``; NULL is one id.

    The ids seen are semi-joined against the batch's own, which are broadcast
    when their measured number is at most ``broadcast_limit``.  That finds the
    ids already written, and the batch then anti-joins that small result."""
    ids = orders.select("order_id")
    if orders.count() <= broadcast_limit:
        ids = F.broadcast(ids)
    seen = seen.select(F.col("order_id").alias("_seen"))
    already = seen.join(ids, seen["_seen"].eqNullSafe(ids["order_id"]), "left_semi")
    return orders.join(already, orders["order_id"].eqNullSafe(already["_seen"]), "left_anti")


def _index_parts(segments: list[Segment], blocks: set[int]) -> list[str]:
    """The folders of the index that hold any of ``blocks``."""
    return [os.path.join(s["part"], f"block={b}") for s in segments for b in s["blocks"] if b in blocks]


def _by_customer(rows: DataFrame) -> DataFrame:
    """Sum ``total_sales`` per customer name; NULL when all are NULL."""
    return rows.groupBy("customer_name").agg(
        F.sum("total_sales").cast("decimal(20,2)").alias("total_sales")
    )


def _customer_parts(spark: SparkSession, output_dir: str, state: State) -> DataFrame | None:
    """Rows whose per-customer sums are the running totals: the last snapshot
    and the deltas of the batches after it.  ``None`` before the first batch."""
    parts = [
        _read(spark, output_dir, table, *state[table])
        for table in ("customer_totals", "customer_deltas")
        if state.get(table)
    ]
    return reduce(DataFrame.unionByName, parts) if parts else None


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    output_dir: str,
    *,
    broadcast_limit: int = BROADCAST_IDS,
    snapshot_every: int = SNAPSHOT_EVERY,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Clean one micro-batch of web order lines and update the result tables.

    Each call writes a new attempt of batch ``batch_id`` and commits it last;
    re-running a batch with the same lines commits the same rows.  The
    cleaned batch is kept (memory, then disk) while it is checked against
    earlier batches and written; a lost executor recomputes its part from
    the batch's files.
    """
    spark = batch.sparkSession
    attempt = uuid.uuid4().hex
    before = state_before(spark, output_dir, batch_id)

    def write(df: DataFrame, table: str, **options) -> str:
        _write(df, output_dir, table, batch_id, attempt, **options)
        return part_name(table, batch_id, attempt)

    orders = clean_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    blocks = {row["block"] for row in orders.select(_block("order_id", block_ids).alias("block")).distinct().collect()}
    known = _index_parts(before.get("order_ids", []), blocks)
    fresh = _not_seen(orders, _read(spark, output_dir, "order_ids", *known), broadcast_limit) if known else orders
    written = write(fresh, "orders")
    orders.unpersist()
    appended = _read(spark, output_dir, "orders", written)

    def index(ids: DataFrame, table: str, blocks: set[int]) -> Segment:
        ids = ids.select("order_id", _block("order_id", block_ids).alias("block"))
        return {"part": write(ids.repartition("block"), table, partition_by="block"), "blocks": sorted(blocks)}

    def merge(segments: list[Segment], level: int) -> Segment:
        blocks = {b for s in segments for b in s["blocks"]}
        return index(_read(spark, output_dir, "order_ids", *_index_parts(segments, blocks)), f"order_ids_{level}", blocks)

    def index_added() -> list[Segment]:
        added = {row["block"] for row in appended.select(_block("order_id", block_ids).alias("block")).distinct().collect()}
        order_ids = before.get("order_ids", [])
        return add_segment(order_ids, index(appended, "order_ids", added), merge) if added else order_ids

    monthly = appended.select(F.month("order_date").alias("month"), F.col("sales").alias("total_sales"))
    if before:
        monthly = monthly.unionByName(_read(spark, output_dir, "monthly_sales", before["monthly_sales"]))
    monthly = monthly.groupBy("month").agg(F.sum("total_sales").cast("decimal(20,2)").alias("total_sales"))

    named = appended.filter(F.col("customer_name").isNotNull())
    deltas = _by_customer(named.select("customer_name", F.col("sales").alias("total_sales")))
    order_ids, monthly_part, delta = together(
        spark, index_added, lambda: write(monthly, "monthly_sales"), lambda: write(deltas, "customer_deltas")
    )
    state = {
        "order_ids": order_ids,
        "monthly_sales": monthly_part,
        "customer_totals": before.get("customer_totals", []),
        "customer_deltas": [*before.get("customer_deltas", []), delta],
    }
    if batch_id % snapshot_every == 0:
        totals = _by_customer(_customer_parts(spark, output_dir, state))
        state |= {"customer_totals": [write(totals, "customer_totals")], "customer_deltas": []}
    write(commit_record(spark, batch_id, attempt, state), "commits")


def start_web_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int = 20,
    available_now: bool = True,
    processing_time: str | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start the ingest stream.  With ``available_now`` it processes every
    file present and stops; otherwise it polls every ``processing_time``.
    ``checkpoint_dir`` holds the stream's progress and belongs to this
    ``output_dir``."""
    ingest = with_sized_caches(
        lambda df, batch_id: ingest_batch(df, batch_id, output_dir, snapshot_every=snapshot_every)
    )
    writer = (
        landing_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """All cleaned orders appended by committed batches, one row per order id."""
    commits = spark.read.schema(T.StructType(PARTS)).parquet(os.path.join(output_dir, "commits"))
    # of two committed attempts of a batch, which have the same rows, one counts
    commits = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    orders = _read(spark, output_dir, "orders").join(commits, ["batch_id", "attempt"], "left_semi")
    return orders.drop("batch_id", "attempt")


def read_monthly_sales(spark: SparkSession, output_dir: str) -> DataFrame:
    """Monthly sales totals as of the last committed batch, highest first."""
    monthly = _read(spark, output_dir, "monthly_sales", last_state(spark, output_dir)["monthly_sales"])
    return monthly.orderBy(*descending("total_sales", ["month"]))


def read_customer_tiers(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per customer name: running total sales and spending tier as of the
    last committed batch (the last snapshot plus the deltas after it)."""
    latest = _by_customer(_customer_parts(spark, output_dir, last_state(spark, output_dir)))
    return latest.select(
        "customer_name", "total_sales", spending_tier(F.col("total_sales")).alias("spending_category")
    )
