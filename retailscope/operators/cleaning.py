"""Removal steps and deduplication.

Each removal drops the rows its audit lists and keeps every row whose
predicate is false or NULL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import keep
from retailscope.operators import predicates as P
from retailscope.session import checkpoint_base


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove rows missing a value in any of ``columns``."""
    return df.filter(keep(P.missing_any(columns)))


def drop_out_of_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Remove rows whose value is below ``lo`` or above ``hi``; NULL stays."""
    return df.filter(keep(P.out_of_range(column, lo, hi)))


def drop_negatives(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove rows with a negative value in any of ``columns``; zero stays."""
    return df.filter(keep(P.negative_any(columns)))


def drop_future_dates(df: DataFrame, columns: Iterable[str], as_of: P.AsOf = None) -> DataFrame:
    """Remove rows dated after ``as_of`` (default today); NULL dates stay."""
    return df.filter(keep(P.after_any(columns, as_of)))


def drop_upper_outliers(df: DataFrame, column: str, k: float = 3.0, measured: DataFrame | None = None) -> DataFrame:
    """One pass of upper ``k``-sigma removal.  The threshold is computed on
    ``df`` itself, so applying this twice removes more.  ``measured`` may hold
    the same values of ``column`` in a form that is cheaper to read again."""
    values = df if measured is None else measured
    return df.filter(keep(P.above(column, P.upper_outlier_threshold(values, column, k))))


def drop_inverted_dates(df: DataFrame, start: str, end: str) -> DataFrame:
    """Remove rows whose ``end`` date is before their ``start`` date; equal or
    NULL dates stay."""
    return df.filter(keep(P.shipped_before_ordered(start, end)))


def drop_duplicated_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove **every** row whose ``key`` value occurs more than once, keeping
    no copy.  NULL never equals another key, so rows with a NULL key stay.

    The repeated keys come from a key-only count (partial counts per task
    before the shuffle, so a key held by many rows costs one row per task),
    and the rows are then anti-joined against them.  Only keys cross the
    network for the count; when few keys repeat, adaptive execution
    broadcasts them and the rows are never shuffled, otherwise it splits
    skewed join partitions.
    """
    repeated = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .filter((F.col("_copies") > 1) & F.col(key).isNotNull())
        .select(key)
    )
    return df.join(repeated, on=key, how="left_anti").select(*df.columns)


def keep_first_per_key(df: DataFrame, key: str, order_by: Sequence[str | Column]) -> DataFrame:
    """Keep only the first row of each ``key`` value by ``order_by``; NULL is
    one key value.

    ``row_number() == 1`` lets Spark insert a per-task group limit before the
    shuffle, so at most one row per key and task crosses the network even
    when one key holds a large share of the rows.  ``order_by`` must be a
    total order within a key (rows tied on it must be copies).
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    return (
        df.withColumn("_first", F.row_number().over(window))
        .filter(F.col("_first") == 1)
        .drop("_first")
    )


PASS_SCHEMA = "pass int, threshold double, rows_in bigint, rows_removed bigint"


def upper_outlier_passes(df: DataFrame, column: str, k: float = 3.0) -> DataFrame:
    """Repeat the upper ``k``-sigma cut until a pass removes nothing and
    report every pass: ``(pass, threshold, rows_in, rows_removed)``.

    The rows a pass keeps are those at or below every threshold so far (NULL
    values always stay), so each pass is one aggregation over the same input
    with a single bound; only that pass's count, mean and deviation come back
    to the driver.  The input is checkpointed first, so the passes re-read
    one column instead of recomputing its lineage.  The last reported pass
    removes nothing; its threshold is NULL when fewer than two values remain.
    """
    spark = df.sparkSession
    checkpoint_base(spark)
    values = df.select(F.col(column).alias("v")).checkpoint(eager=True)

    def measure(bound: float | None) -> tuple[int, float | None]:
        current = values if bound is None else values.filter(keep(F.col("v") > F.lit(bound)))
        v = F.col("v")
        n_values = F.count(v)
        mean = F.when(n_values > 0, F.sum(v) / n_values).cast("double")
        row = current.agg(
            F.count(F.lit(1)).alias("rows"),
            (mean + F.lit(k) * F.stddev_samp(v)).alias("threshold"),
        ).first()
        return row["rows"], row["threshold"]

    passes = []
    bound = None
    rows_in, threshold = measure(bound)
    while True:
        if threshold is None:
            passes.append((len(passes) + 1, None, rows_in, 0))
            break
        bound = threshold if bound is None else min(bound, threshold)
        rows_out, next_threshold = measure(bound)
        passes.append((len(passes) + 1, float(threshold), rows_in, rows_in - rows_out))
        if rows_out == rows_in:
            break
        rows_in, threshold = rows_out, next_threshold
    return spark.createDataFrame(passes, PASS_SCHEMA)
