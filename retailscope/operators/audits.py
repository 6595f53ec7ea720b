"""Audits: queries that change nothing and return the offending rows.

Each audit returns every offending row with all its columns (a row present
several times is listed as often), or the offending key values with their
counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.operators import predicates as P


def find_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows missing a value in any of ``columns``."""
    return df.filter(P.missing_any(columns))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, count)`` for each key value held by more than one row; NULL is
    one value.  The count is combined on the map side, so a key held by a
    large share of the rows costs no more than any other."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def find_out_of_range(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Rows whose value lies below ``lo`` or above ``hi`` (NULL not listed)."""
    return df.filter(P.out_of_range(column, lo, hi))


def find_negatives(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Rows with a negative value in any of ``columns``."""
    return df.filter(P.negative_any(columns))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of ``column``, NULL included."""
    return df.select(column).distinct()


def find_padded(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text starts or ends with a space."""
    return df.filter(P.padded(column))


def find_future_dates(df: DataFrame, columns: Iterable[str], as_of: P.AsOf = None) -> DataFrame:
    """Rows with any of the date ``columns`` after ``as_of`` (default today)."""
    return df.filter(P.after_any(columns, as_of))


def find_upper_outliers(df: DataFrame, column: str, k: float = 3.0, measured: DataFrame | None = None) -> DataFrame:
    """Rows whose value lies strictly above ``mean + k * stddev_samp`` of the
    column in ``df``.  ``measured`` may hold the same values of ``column`` in a
    form that is cheaper to read again."""
    values = df if measured is None else measured
    return df.filter(P.above(column, P.upper_outlier_threshold(values, column, k)))
