"""Keep the cleaned store orders correct as order files land.

The outlier limit of the store cleaning depends on all lines, so each new file
moves it: an order may lose the line that stood for it, or get an earlier one
back.  Still no batch cleans old lines again.  Every line is typed and
standardised once, when its file lands, and kept in ``lines``.  The limit
follows from sums that each batch adds to.  A batch then decides anew only for
the orders it has lines of, and for those with a line between the old limit
and the new one.  Tables below ``output_dir``:

``lines``
    all lines so far, typed and standardised, sorted by order id;
``high_sales``
    order id and sales of lines that may come near the limit;
``orders``
    per batch, the line that now stands for each order it decided on, or that
    none does.

Together the ``orders`` of all batches give the cleaned table; of each order
the latest counts.  Files may land in any order.  ``commits`` makes each file
count once (see ``retailscope.streaming.batches``).
"""

from __future__ import annotations

import math
import os
import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailscope.functions.numeric import keep
from retailscope.operators import predicates as P
from retailscope.operators.cleaning import keep_first_per_key
from retailscope.plans.store import LOAD_ORDER, OUTLIER_SIGMAS, standardise_text, type_store
from retailscope.schemas import STORE
from retailscope.streaming.batches import (
    Segment,
    add_segment,
    commit_record,
    last_state,
    part_name,
    state_before,
    with_sized_caches,
    write_part,
)

FILE_SCHEMA = T.StructType(
    [*STORE.raw_schema().fields, T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType())]
)
LINES = T.StructType([*STORE.typed_schema().fields, *FILE_SCHEMA.fields[-2:]])
SCHEMAS = {
    "lines": LINES,
    "high_sales": T.StructType([f for f in LINES.fields if f.name in ("order_id", "sales")]),
    "orders": T.StructType([*LINES.fields, T.StructField("batch", T.LongType()), T.StructField("present", T.BooleanType())]),
}
# Lines above this share of the first limit are kept in ``high_sales``.
NEAR = 0.5
# Decided orders are broadcast to the lines up to this many.
BROADCAST_IDS = 1_000_000
# Ranges of order ids in which earlier lines are looked up.
ID_RANGES = 64


def outlier_limit(count: int, total: Decimal, squares: Decimal) -> float | None:
    """Mean plus three sample standard deviations, from exact sums; None with
    fewer than two values, as then nothing is an outlier."""
    if count < 2:
        return None
    spread = (count * squares - total * total) / (count * (count - 1))
    return float(total / count) + OUTLIER_SIGMAS * math.sqrt(spread)


def _above(limit: float | None) -> Column:
    return F.lit(False) if limit is None else F.coalesce(F.col("sales").cast("double") > limit, F.lit(False))


def id_ranges(ids: DataFrame) -> Column:
    """A filter that no row with one of ``ids`` fails: at most about
    ``ID_RANGES`` ranges, one for each beginning that ids share.  Parquet skips
    the parts of a table outside them."""
    order_id, longest = F.col("order_id"), STORE.length_limit("order_id")
    counts = ids.agg(F.max(order_id.isNull()), *(F.approx_count_distinct(F.left(order_id, F.lit(k))) for k in range(1, longest + 1))).first()
    shared = max((k for k in range(1, longest + 1) if counts[k] <= ID_RANGES), default=0)
    within = order_id.isNull() if counts[0] else F.lit(False)
    for _, low, high in ids.where(order_id.isNotNull()).groupBy(F.left(order_id, F.lit(shared))).agg(F.min(order_id), F.max(order_id)).collect():
        within = within | order_id.between(low, high)
    return within


def _of_orders(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Rows whose order is among ``ids`` (``left_semi``) or not (``left_anti``);
    NULL is one order."""
    ids = ids.select(F.col("order_id").alias("_id"))
    return rows.join(ids, rows["order_id"].eqNullSafe(ids["_id"]), how)


def ingest_store_batch(batch: DataFrame, batch_id: int, output_dir: str) -> None:
    """Add the lines of some files and bring the cleaned orders up to date."""
    spark = batch.sparkSession
    attempt = uuid.uuid4().hex
    before = state_before(spark, output_dir, batch_id)

    def write(df: DataFrame, table: str) -> Segment:
        write_part(df, output_dir, table, batch_id, attempt)
        return {"part": part_name(table, batch_id, attempt)}

    def read(table: str, segments: list[Segment]) -> DataFrame:
        return _read(spark, output_dir, table, segments)

    # ranges are found by reading the lines once more, so they are typed afterwards
    sorted_lines = batch.repartitionByRange("order_id").sortWithinPartitions("order_id")
    new_lines = write(standardise_text(type_store(sorted_lines, with_load_order=True)).select(*LINES.names), "lines")
    new = read("lines", [new_lines])

    sums = new.agg(F.count("sales"), F.sum("sales"), F.sum(F.col("sales") * F.col("sales"))).first()
    count, total, squares = (a + (b or 0) for a, b in zip(map(Decimal, before.get("sums", ["0"] * 3)), sums, strict=True))
    old_limit, limit = before.get("limit"), outlier_limit(int(count), total, squares)
    near = before.get("near")
    near = NEAR * limit if near is None and limit is not None else near

    earlier = before.get("lines", [])
    decided = new.select("order_id")
    if earlier and old_limit != limit:
        low, high = sorted(math.inf if bound is None else bound for bound in (old_limit, limit))
        # few lines are that high; a limit below them has to search all lines
        table = "high_sales" if before.get("near") is not None and low > near else "lines"
        moved = F.col("sales").cast("double").between(low, high)
        decided = decided.union(read(table, before[table]).where(moved).select("order_id"))
    decided = decided.distinct().persist()
    candidates = new
    if earlier:
        ids = F.broadcast(decided) if decided.count() <= BROADCAST_IDS else decided
        candidates = new.unionByName(_of_orders(read("lines", earlier).where(id_ranges(decided)), ids, "left_semi"))
    left = candidates.where(~_above(limit)).where(keep(P.shipped_before_ordered()))
    current = keep_first_per_key(left, "order_id", LOAD_ORDER).withColumn("present", F.lit(True))
    written = write(current.withColumn("batch", F.lit(batch_id).cast("long")).select(*SCHEMAS["orders"].names), "orders")
    gone = _of_orders(decided, read("orders", [written]), "left_anti")
    gone = gone.withColumns({"batch": F.lit(batch_id).cast("long"), "present": F.lit(False)})
    empty = read("orders", [written]).limit(0)
    removed = write(empty.unionByName(gone, allowMissingColumns=True), "orders_removed")
    decided.unpersist()

    def merge(table: str):
        def merged(segments: list[Segment], level: int) -> Segment:
            rows = read(table, segments)
            if table == "orders":
                rows = latest_decisions(rows)
            return write(rows.repartitionByRange("order_id").sortWithinPartitions("order_id"), f"{table}_{level}")

        return merged

    high = write(new.where(_above(near)).select("order_id", "sales") if near is not None else new.select("order_id", "sales"), "high_sales")
    orders = add_segment(before.get("orders", []), {"part": written["part"], "removed": removed["part"]}, merge("orders"))
    state = {
        "sums": [str(count), str(total), str(squares)],
        "limit": limit,
        "near": near,
        "lines": add_segment(earlier, new_lines, merge("lines")),
        "high_sales": add_segment(before.get("high_sales", []), high, merge("high_sales")),
        "orders": orders,
    }
    write(commit_record(spark, batch_id, attempt, state), "commits")


def _read(spark: SparkSession, output_dir: str, table: str, segments: list[Segment]) -> DataFrame:
    parts = [s[key] for s in segments for key in ("part", "removed") if key in s]
    return spark.read.schema(SCHEMAS[table]).parquet(*(os.path.join(output_dir, part) for part in parts))


def latest_decisions(orders: DataFrame) -> DataFrame:
    """Of each order, what the last batch that decided on it found."""
    return keep_first_per_key(orders, "order_id", [F.desc("batch")])


def read_store_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The cleaned store orders of all files that landed so far, as the
    cleaning job would give them."""
    orders = _read(spark, output_dir, "orders", last_state(spark, output_dir)["orders"])
    return latest_decisions(orders).where("present").select(*STORE.names)


def start_store_ingest(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, *, files_per_batch: int = 20, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over Parquet files of raw store lines that land in
    ``landing_dir``.  With ``available_now`` it stops after the files present.
    ``checkpoint_dir`` holds the progress and belongs to ``output_dir``."""
    files = (
        spark.readStream.schema(FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )
    ingest = with_sized_caches(lambda df, batch_id: ingest_store_batch(df, batch_id, output_dir))
    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
