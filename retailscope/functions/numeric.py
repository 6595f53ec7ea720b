"""Predicate and decimal helpers.

Reports round exactly once, in decimal arithmetic, half away from zero
(``round`` on a decimal rounds HALF_UP), and return ``decimal(20,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TYPE = "decimal(20,2)"


def keep(predicate: Column) -> Column:
    """Row filter that keeps every row for which ``predicate`` is not true.

    A removal step such as "delete rows whose age is out of range" must keep
    rows whose predicate is NULL (a NULL age stays); ``~predicate`` alone would
    drop them.
    """
    return ~F.coalesce(predicate, F.lit(False))


def round2(x: Column) -> Column:
    """Round a decimal once to two places and type it as ``decimal(20,2)``."""
    return F.round(x, 2).cast(RESULT_TYPE)


def as_decimal(c: Column) -> Column:
    """Integer measures become decimals so averages stay exact."""
    return c.cast("decimal(20,2)")


def mean2(c: Column) -> Column:
    """Exact mean of the non-NULL values: ``sum / count`` in decimal, rounded
    once.  NULL when there are no values.

    Spark's ``avg`` of a decimal already rounds to six places, which can move
    the second decimal of a mean over many rows; dividing the exact sum does
    not.
    """
    n = F.count(c)
    return F.when(n > 0, round2(F.sum(as_decimal(c)) / n))


def dec2(x: Column) -> Column:
    """A double that carries at most a few decimals (an interpolated
    percentile of cents) to a two-decimal result.  Going through
    ``decimal(20,6)`` first undoes binary representation error, so a
    half-cent such as 1.005 rounds up as the exact value would."""
    return round2(x.cast("decimal(20,6)"))


def percent_of(part: Column, total: Column) -> Column:
    """``part * 100 / total`` as an exact decimal rounded once; NULL when the
    total is zero or NULL."""
    return F.when(
        total > 0, round2(part.cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"))
    )


def ratio_percent(numerator: Column, denominator: Column, label: str) -> Column:
    """``numerator / denominator * 100`` rounded once, NULL if either side is
    NULL.  A zero denominator fails the job, as a division by zero must."""
    return F.when(
        denominator == 0,
        F.raise_error(F.lit(f"division by zero: {label} sums to zero")),
    ).otherwise(round2(numerator * 100 / denominator))
