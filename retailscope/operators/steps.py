"""Row accounting for multi-step cleaning jobs.

A cleaning summary lists, for each removal step in order, the rows that
reach it, the rows it removes and the rows it passes on.  The counts come
from a few aggregations over stages the job builds anyway; these helpers
turn such one-row aggregations into the per-step table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_bool(predicate: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(predicate, F.lit(False))


def step_counts(df: DataFrame, counts: dict[int, Column]) -> DataFrame:
    """One aggregation over ``df`` returning a row ``(step_no, value)`` per
    entry of ``counts``; a NULL count becomes 0."""
    one = df.agg(*[c.alias(f"s{i}") for i, c in counts.items()])
    rows = [
        F.struct(
            F.lit(i).alias("step_no"),
            F.coalesce(F.col(f"s{i}").cast("bigint"), F.lit(0).cast("bigint")).alias("value"),
        )
        for i in counts
    ]
    return one.select(F.inline(F.array(*rows)))


def summarise_steps(parts: DataFrame, steps: tuple[str, ...]) -> DataFrame:
    """From ``(step_no, value)`` rows, where step 0 carries the input row
    count and step ``k`` (1-based, named ``steps[k-1]``) the rows it removes,
    build ``(step_no, step, rows_in, rows_removed, rows_out)``.

    The frame holds one row per step, so the running sum is a tiny
    single-task window whatever the size of the data.
    """
    whole = Window.partitionBy()
    upto = Window.orderBy("step_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = F.array(*[F.lit(s) for s in steps])
    removed = F.when(F.col("step_no") > 0, F.col("value")).otherwise(F.lit(0).cast("bigint"))
    input_rows = F.max(F.when(F.col("step_no") == 0, F.col("value"))).over(whole)
    rows_out = F.col("input_rows") - F.col("removed_so_far")
    return (
        parts.withColumn("input_rows", input_rows)
        .withColumn("rows_removed", removed)
        .withColumn("removed_so_far", F.sum("rows_removed").over(upto))
        .filter(F.col("step_no") > 0)
        .select(
            F.col("step_no").cast("int").alias("step_no"),
            F.element_at(names, F.col("step_no").cast("int")).alias("step"),
            (rows_out + F.col("rows_removed")).cast("bigint").alias("rows_in"),
            F.col("rows_removed").cast("bigint").alias("rows_removed"),
            rows_out.cast("bigint").alias("rows_out"),
        )
        .orderBy("step_no")
    )
