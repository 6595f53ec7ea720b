"""Descriptive statistics of numeric measures.

Means are exact decimal ``sum / count``; percentiles interpolate linearly at
rank ``p * (n - 1)`` between the sorted non-NULL values; the standard
deviation is the sample one.  Every result is rounded once to two places.

Exact statistics come from a *profile*: one row, computed by
``quantiles.percentile_frame``, that ranks the distinct values of all
measures with bounded memory per task and reads its input once.  The
describe, median and mean–median gap reports are all selections from a
profile, so a job that needs several of them computes the profile once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.numeric import RESULT_TYPE, dec2, mean2, round2
from retailscope.operators.quantiles import percentile_frame

QUARTILES = (0.25, 0.5, 0.75)
MEDIAN = QUARTILES.index(0.5)
STATISTICS = (
    "Mean",
    "Median",
    "Standard Deviation",
    "Minimum",
    "25th Percentile (Q1)",
    "75th Percentile (Q3)",
    "Maximum",
)


def approx_quartiles(c: Column, accuracy: int = 10000) -> Column:
    """Array of approximate quartiles with rank error at most ``n / accuracy``.
    The sketch has a fixed size, so memory does not grow with the data."""
    return F.percentile_approx(c, list(QUARTILES), accuracy).cast("array<double>")


def stddev2(c: Column) -> Column:
    """Sample standard deviation rounded to two places; NULL below two values."""
    return round2(F.stddev_samp(c).cast("decimal(30,12)"))


def _decimal(c: Column) -> Column:
    return c.cast(RESULT_TYPE)


def profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row: for each measure its quartiles, count, exact sum, extremes
    and sample deviation, from one read of ``df``."""
    return percentile_frame(df, measures, QUARTILES)


def _seven_rows(
    measures: Sequence[str],
    stat: Callable[[str, str], Column],
    quartile: Callable[[str, int], Column],
) -> Column:
    def row(label: str, pick: Callable[[str], Column]) -> Column:
        return F.struct(F.lit(label).alias("statistic"), *[pick(m).alias(m) for m in measures])

    return F.inline(
        F.array(
            row("Mean", lambda m: stat(m, "mean")),
            row("Median", lambda m: quartile(m, 1)),
            row("Standard Deviation", lambda m: stat(m, "sd")),
            row("Minimum", lambda m: stat(m, "min")),
            row("25th Percentile (Q1)", lambda m: quartile(m, 0)),
            row("75th Percentile (Q3)", lambda m: quartile(m, 2)),
            row("Maximum", lambda m: stat(m, "max")),
        )
    )


def describe_from_profile(one: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The seven-row description (``statistic`` then one column per measure)
    from a ``profile`` row."""

    def stat(m: str, name: str) -> Column:
        s = F.col(m)
        if name == "mean":
            return F.when(s["n"] > 0, round2(s["total"].cast("decimal(30,10)") / s["n"]))
        if name == "sd":
            return round2(s["sd"].cast("decimal(30,12)"))
        return _decimal(s["minimum" if name == "min" else "maximum"])

    def quartile(m: str, i: int) -> Column:
        return round2(F.col(m)["q"][i])

    return one.select(_seven_rows(measures, stat, quartile))


def describe_measures(
    df: DataFrame, measures: Sequence[str], *, approximate: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Seven rows (``statistic`` then one column per measure): Mean, Median,
    Standard Deviation, Minimum, 25th and 75th percentile and Maximum.

    Exact by default, from one ``profile`` of ``df``.  With ``approximate``
    the percentiles come from a fixed-size sketch (``percentile_approx``) in
    one plain aggregation, and the other statistics stay exact.
    """
    if not approximate:
        return describe_from_profile(profile(df, measures), measures)
    aggs = []
    for m in measures:
        c = F.col(m)
        aggs += [
            mean2(c).alias(f"{m}__mean"),
            stddev2(c).alias(f"{m}__sd"),
            _decimal(F.min(c)).alias(f"{m}__min"),
            _decimal(F.max(c)).alias(f"{m}__max"),
            approx_quartiles(c, accuracy).alias(f"{m}__q"),
        ]

    def stat(m: str, name: str) -> Column:
        return F.col(f"{m}__{name}")

    def quartile(m: str, i: int) -> Column:
        return dec2(F.col(f"{m}__q")[i])

    return df.agg(*aggs).select(_seven_rows(measures, stat, quartile))


def medians_from_profile(one: DataFrame, measures: Sequence[str], position: int = MEDIAN) -> DataFrame:
    """One row: ``median_<m>`` from a percentile row whose ``q`` holds the
    median at ``position``."""
    return one.select(*[round2(F.col(m)["q"][position]).alias(f"median_{m}") for m in measures])


def medians(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row: ``median_<m>``, the exact interpolated median of each measure."""
    return medians_from_profile(percentile_frame(df, measures, [0.5]), measures, 0)


def stddevs(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row: ``stddev_<m>``, the sample standard deviation of each measure."""
    return df.agg(*[stddev2(F.col(m)).alias(f"stddev_{m}") for m in measures])


def gap_from_profile(one: DataFrame, measures: Sequence[str], position: int = MEDIAN) -> DataFrame:
    """One row: ``diff_<m>_mean_median`` from a percentile row whose ``q``
    holds the median at ``position``: the exact mean minus the exact median,
    rounded once after subtracting."""
    out = []
    for m in measures:
        s = F.col(m)
        mean = s["total"].cast("decimal(30,10)") / s["n"]
        out.append(F.when(s["n"] > 0, round2(mean - s["q"][position])).alias(f"diff_{m}_mean_median"))
    return one.select(*out)


def mean_median_gap(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row: ``diff_<m>_mean_median``, the exact mean minus the exact
    median, both from the same ranked distinct values."""
    return gap_from_profile(percentile_frame(df, measures, [0.5]), measures, 0)
