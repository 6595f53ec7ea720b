"""Row predicates shared by an audit and by the removal step it reports on.

An audit lists the rows for which a predicate is true; the matching removal
keeps the rows for which it is not true (``keep``), so a NULL predicate
keeps its row.  Both sides use the same expression, so they split any input
exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AsOf = dt.date | str | Column | None


def as_of_date(as_of: AsOf) -> Column:
    """The as-of date as a column; ``None`` means today's date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def any_of(predicates: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, predicates)


def missing_any(columns: Iterable[str]) -> Column:
    """Some listed column is NULL."""
    return any_of(F.col(c).isNull() for c in columns)


def out_of_range(column: str, lo, hi) -> Column:
    """Value below ``lo`` or above ``hi``; both bounds are valid, NULL is unknown."""
    return ~F.col(column).between(lo, hi)


def negative_any(columns: Iterable[str]) -> Column:
    """Some listed value is below zero."""
    return any_of(F.col(c) < 0 for c in columns)


def padded(column: str) -> Column:
    """Text starts or ends with a space (U+0020)."""
    c = F.col(column)
    return c.startswith(" ") | c.endswith(" ")


def after_any(columns: Iterable[str], as_of: AsOf = None) -> Column:
    """Some listed date is after the as-of date."""
    limit = as_of_date(as_of)
    return any_of(F.col(c) > limit for c in columns)


def shipped_before_ordered(order_date: str = "order_date", ship_date: str = "ship_date") -> Column:
    return F.col(ship_date) < F.col(order_date)


def upper_outlier_threshold(df: DataFrame, column: str, k: float = 3.0) -> Column:
    """``mean + k * sample standard deviation`` of the non-NULL values of
    ``column`` in ``df``, as a scalar subquery.

    The threshold stays in the query plan: Spark runs the one-row aggregate
    as a subquery and feeds its value to the filter, so nothing is collected
    to the driver and no join is needed.  It is NULL with fewer than two
    values, so then nothing lies above it.
    """
    c = F.col(column)
    n = F.count(c)
    exact_mean = F.when(n > 0, F.sum(c) / n).cast("double")
    return df.select((exact_mean + F.lit(k) * F.stddev_samp(c)).alias("threshold")).scalar()


def above(column: str, threshold: Column) -> Column:
    return F.col(column) > threshold
