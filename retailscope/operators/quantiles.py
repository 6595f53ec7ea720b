"""Exact percentiles with bounded memory per task.

Spark's ``percentile`` keeps a map of every distinct value and merges the
maps of all tasks in one final task, so that task holds every distinct value
of the column.  Here the same exact result comes from plain aggregations and
windows, none of which gathers more than a bounded amount of data in one
task.  All measures go through one pipeline, keyed by measure:

1. each distinct value is counted, as its unscaled integer (cents for a
   ``decimal(10,2)``);
2. values fall into buckets by their high bits, so a bucket holds at most
   ``2**k`` distinct values and a measure has at most ``2**20`` buckets,
   whatever the data;
3. running sums over the bucket totals give each bucket's first rank and
   each measure's count ``n``;
4. a running count inside each bucket gives every value its range of ranks;
5. one aggregation picks the values at ranks ``floor(p * (n - 1))`` and
   ``ceil(p * (n - 1))`` and interpolates them in exact decimal arithmetic.

The result is a scalar subquery, so it combines with other aggregates of
the same table without a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A measure never has more than 2**MAX_BUCKET_BITS buckets of distinct values.
MAX_BUCKET_BITS = 20
# A bucket never spans more than 2**MAX_LOW_BITS distinct values.  Types wider
# than both limits together may have more buckets, as far as values spread.
MAX_LOW_BITS = 20
# Digits kept after the measure's own scale in an interpolated percentile.
EXTRA_SCALE = 6


def _scale_and_digits(data_type: T.DataType) -> tuple[int, int]:
    """Decimal scale and number of decimal digits of the unscaled values."""
    if isinstance(data_type, T.DecimalType):
        return data_type.scale, data_type.precision
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType)):
        return 0, 10
    if isinstance(data_type, T.LongType):
        return 0, 19
    raise TypeError(f"exact percentiles need an integer or decimal column, not {data_type}")


def bucket_bits(data_type: T.DataType) -> int:
    """Low bits dropped to form a bucket: enough that the type's whole range
    fits in ``2**MAX_BUCKET_BITS`` buckets, but at most ``MAX_LOW_BITS``."""
    _, digits = _scale_and_digits(data_type)
    range_bits = math.ceil(math.log2(2 * 10**digits))
    return min(MAX_LOW_BITS, max(0, range_bits - MAX_BUCKET_BITS))


def ranked_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per measure ``m`` (index into ``columns``) and distinct
    non-NULL value: ``u`` (the unscaled value), ``c`` (its count), ``start``
    (rank of its first copy, from 0), ``n`` (the measure's count) and
    ``mean_u`` (the measure's mean, unscaled, as a double)."""
    stacked = []
    for i, column in enumerate(columns):
        data_type = df.schema[column].dataType
        scale, _ = _scale_and_digits(data_type)
        unscaled = (F.col(column) * F.lit(10**scale)) if scale else F.col(column)
        stacked.append(
            F.struct(
                F.lit(i).alias("m"),
                unscaled.cast("bigint").alias("u"),
                F.lit(bucket_bits(data_type)).alias("bits"),
            )
        )
    counts = (
        df.select(F.inline(F.array(*stacked)))
        .filter(F.col("u").isNotNull())
        .groupBy("m", "u", "bits")
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("b", F.expr("shiftright(u, bits)"))
    )
    per_measure = Window.partitionBy("m")
    in_order = per_measure.orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        counts.groupBy("m", "b")
        .agg(
            F.sum("c").alias("bucket_rows"),
            F.sum(F.col("u").cast("decimal(38,0)") * F.col("c")).alias("bucket_total"),
        )
        .withColumn("bucket_start", F.sum("bucket_rows").over(in_order) - F.col("bucket_rows"))
        .withColumn("n", F.sum("bucket_rows").over(per_measure))
        .withColumn("mean_u", (F.sum("bucket_total").over(per_measure) / F.col("n")).cast("double"))
        .select("m", "b", "bucket_start", "n", "mean_u")
    )
    in_bucket = (
        Window.partitionBy("m", "b").orderBy("u").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        counts.join(buckets, ["m", "b"])
        .withColumn("start", F.col("bucket_start") + F.sum("c").over(in_bucket) - F.col("c"))
        .select("m", "u", "c", "start", "n", "mean_u")
    )


def _covering(rank: Column) -> Column:
    """The unscaled value whose ranks cover ``rank`` (each row's own measure)."""
    covers = (F.col("start") <= rank) & (rank < F.col("start") + F.col("c"))
    return F.max(F.when(covers, F.col("u")))


def percentile_frame(df: DataFrame, columns: Sequence[str], ps: Sequence[float]) -> DataFrame:
    """One row with a struct per column of ``columns``: ``q``, the array of
    exact percentiles ``ps`` of its non-NULL values, linearly interpolated at
    rank ``p * (n - 1)`` (ranks from 0); ``n``, the number of values;
    ``total``, their exact sum; ``minimum`` and ``maximum``; and ``sd``, the
    sample standard deviation (a double, NULL below two values), summed
    around the mean so large values do not cancel.  Percentiles are exact
    decimals (the column's scale plus six digits); NULL when the column has
    no values.  The input is read once for all of it.

    The distinct values are aggregated per measure first (one small group per
    measure), then the few measure rows are laid out side by side.
    """
    ranked = ranked_values(df, columns)
    u, c = F.col("u"), F.col("c")
    aggs = []
    for j, p in enumerate(ps):
        rank = F.lit(Decimal(str(p))).cast("decimal(10,6)") * (F.col("n") - 1)
        lo, hi = F.floor(rank), F.ceil(rank)
        aggs += [
            _covering(lo).alias(f"lo{j}"),
            _covering(hi).alias(f"hi{j}"),
            F.max(rank - lo).alias(f"frac{j}"),
        ]
    aggs += [
        F.max("n").alias("n"),
        F.sum(u.cast("decimal(38,0)") * c).alias("total_u"),
        F.min(u).alias("min_u"),
        F.max(u).alias("max_u"),
        F.sum(c * F.pow(u - F.col("mean_u"), 2)).alias("squares"),
    ]
    per_measure = ranked.groupBy("m").agg(*aggs)

    fields = []
    for i, column in enumerate(columns):
        scale, _ = _scale_and_digits(df.schema[column].dataType)
        unit = F.lit(10**scale)

        def mine(name: str) -> Column:
            return F.max(F.when(F.col("m") == i, F.col(name)))

        values = [
            ((mine(f"lo{j}") + mine(f"frac{j}") * (mine(f"hi{j}") - mine(f"lo{j}"))) / unit).cast(
                f"decimal(38,{scale + EXTRA_SCALE})"
            )
            for j in range(len(ps))
        ]
        n = mine("n")
        fields.append(
            F.struct(
                F.array(*values).alias("q"),
                F.coalesce(n, F.lit(0).cast("bigint")).alias("n"),
                (mine("total_u") / unit).cast(f"decimal(38,{scale})").alias("total"),
                (mine("min_u") / unit).cast(f"decimal(38,{scale})").alias("minimum"),
                (mine("max_u") / unit).cast(f"decimal(38,{scale})").alias("maximum"),
                F.when(n > 1, F.sqrt(mine("squares") / (n - 1)) / unit).alias("sd"),
            ).alias(column)
        )
    return per_measure.agg(*fields)


def exact_percentiles(df: DataFrame, columns: Sequence[str], ps: Sequence[float]) -> Column:
    """Scalar subquery: the struct of ``percentile_frame`` with one field per
    column, each holding ``q``, ``n`` and ``total``."""
    frame = percentile_frame(df, columns, ps)
    return frame.select(F.struct(*columns).alias("percentiles")).scalar()


def fifth_scores(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Per column of ``columns`` a score from 1 to 5 for the rows of ``df``:
    ``1 + floor(5 * b / n)``, where ``b`` of the ``n`` values are strictly
    smaller, so equal values get equal scores.

    A score only needs the smallest value that reaches it, so four values per
    column go back to the rows, as a scalar subquery."""
    ranked = ranked_values(df, columns)
    reached = [F.min(F.when(F.col("start") * 5 >= F.col("n") * k, F.col("u"))) for k in range(1, 5)]
    per_measure = ranked.groupBy("m").agg(F.array(*reached).alias("cuts"))
    cuts = per_measure.agg(F.map_from_entries(F.collect_list(F.struct("m", "cuts")))).scalar()
    scores = {}
    for i, column in enumerate(columns):
        scale, _ = _scale_and_digits(df.schema[column].dataType)
        value = (F.col(column) * F.lit(10**scale)).cast("bigint")
        own = F.element_at(cuts, F.lit(i))
        passed = [F.when(value >= own[k], 1).otherwise(0) for k in range(4)]
        scores[column] = sum(passed, F.lit(1))
    return scores
