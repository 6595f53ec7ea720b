"""Grouped and whole-table reports.

All aggregations are plain ``groupBy``/``agg`` plans: Spark computes partial
aggregates before the shuffle, so each task sends one row per group, and a
group holding a large share of the rows costs no more than any other.
Sums of ``decimal(10,2)`` are exact ``decimal(20,2)``; sums of integers are
``bigint``.

Sort order follows the reports' rules: a NULL total ranks above every number
when sorting descending and after every number when sorting ascending, and
ties go to the group keys ascending with NULL last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.numeric import mean2, percent_of, ratio_percent


def descending(total: str, keys: Sequence[str]) -> list[Column]:
    """Sort by ``total`` descending with NULL first, then keys ascending with NULL last."""
    return [F.desc_nulls_first(total)] + [F.asc_nulls_last(k) for k in keys]


def ascending(total: str, keys: Sequence[str]) -> list[Column]:
    """Sort by ``total`` ascending with NULL last, then keys ascending with NULL last."""
    return [F.asc_nulls_last(total)] + [F.asc_nulls_last(k) for k in keys]


def totals(df: DataFrame, sums: Mapping[str, str]) -> DataFrame:
    """One row of sums: ``{output_name: column}``.  NULL values are ignored
    and an empty input gives NULLs."""
    return df.agg(*[F.sum(c).alias(name) for name, c in sums.items()])


def sums_by(df: DataFrame, keys: str | Sequence[str], sums: Mapping[str, str]) -> DataFrame:
    """One row per group of ``keys`` (NULL is a group) with ``{name: column}`` sums."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*[F.sum(c).alias(name) for name, c in sums.items()])


def averages_by(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """``average_<m>`` per group: the exact mean of the non-NULL values."""
    return df.groupBy(key).agg(*[mean2(F.col(m)).alias(f"average_{m}") for m in measures])


def performance_by(df: DataFrame, key: str, *, with_quantity: bool = True) -> DataFrame:
    """``total_sales``, optionally ``total_quantity``, and ``total_profit`` per
    group, most profitable first."""
    sums = {"total_sales": "sales"}
    if with_quantity:
        sums["total_quantity"] = "quantity"
    sums["total_profit"] = "profit"
    return sums_by(df, key, sums).orderBy(*descending("total_profit", [key]))


def period_totals(df: DataFrame, period: str, date_column: str, sums: Mapping[str, str]) -> DataFrame:
    """Sums per calendar ``period`` (``year`` or ``month``, years pooled for
    months) of ``date_column``; a NULL date forms one NULL period."""
    part = {"year": F.year, "month": F.month}[period]
    return (
        df.groupBy(part(date_column).alias(period))
        .agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    )


def margin_by(df: DataFrame, key: str) -> DataFrame:
    """Sales, profit and profit margin percent per group, best margin first.
    A group whose sales sum to zero fails the job."""
    return (
        sums_by(df, key, {"total_sales": "sales", "total_profit": "profit"})
        .withColumn(
            "profit_margin_percent",
            ratio_percent(F.col("total_profit"), F.col("total_sales"), f"sales of a {key}"),
        )
        .orderBy(*descending("profit_margin_percent", [key]))
    )


def profit_margin(df: DataFrame) -> DataFrame:
    """Overall ``profit_margin_percent``: summed profit over summed sales, times 100."""
    return df.agg(
        ratio_percent(F.sum("profit"), F.sum("sales"), "sales").alias("profit_margin_percent")
    )


def band_totals(
    df: DataFrame,
    column: str,
    threshold,
    *,
    label: str,
    above: str,
    rest: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Sums for rows with ``column > threshold`` versus all others (NULL
    included in the others), one row per band that occurs."""
    band = F.when(F.col(column) > threshold, F.lit(above)).otherwise(F.lit(rest))
    return df.groupBy(band.alias(label)).agg(*[F.sum(c).alias(n) for n, c in sums.items()])


def row_share(df: DataFrame, dim: str) -> DataFrame:
    """``(dim, count, percentage)``: rows per group and their share of all
    rows, count descending, ties by ``dim``.

    The grand total is a scalar subquery over the per-group counts, so no
    window has to gather rows into one task.
    """
    counts = df.groupBy(dim).agg(F.count(F.lit(1)).alias("count"))
    total = counts.select(F.sum("count")).scalar()
    return counts.withColumn("percentage", percent_of(F.col("count"), total)).orderBy(
        F.desc("count"), F.asc_nulls_last(dim)
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    k: int,
    *,
    highest: bool = True,
) -> DataFrame:
    """The ``k`` groups of ``keys`` with the highest (or lowest) sum of
    ``column``, named ``name``.  Spark plans sort-and-limit as a per-task top
    ``k`` followed by one merge of ``k`` rows per task."""
    grouped = sums_by(df, keys, {name: column})
    order = descending(name, keys) if highest else ascending(name, keys)
    return grouped.orderBy(*order).limit(k)


def value_frequency(df: DataFrame, column: str) -> DataFrame:
    """``(value, frequency)`` for each exact value of ``column`` (NULL is a
    value), most frequent first."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy(F.desc("frequency"), F.asc_nulls_last(column))
    )


def key_counts(df: DataFrame, key: str, name: str, *, more_than: int = 1) -> DataFrame:
    """``(key, name)`` for groups of ``key`` with more than ``more_than`` rows."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
        .filter(F.col(name) > more_than)
    )
