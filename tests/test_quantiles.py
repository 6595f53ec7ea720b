"""Exact percentiles from bucketed rank counts against a plain Python
computation on the same values."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from retailscope.operators.quantiles import bucket_bits, percentile_frame
from retailscope.operators import stats
from pyspark.sql import types as T

PS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def brute(values, p):
    xs = sorted(v for v in values if v is not None)
    if not xs:
        return None
    rank = Decimal(str(p)) * (len(xs) - 1)
    lo = int(rank)
    hi = min(lo + 1, len(xs) - 1) if rank != lo else lo
    return xs[lo] + (rank - lo) * (xs[hi] - xs[lo])


def money_values(seed):
    rng = random.Random(seed)
    values = [Decimal(rng.randint(-5_000_000, 90_000_000)) / 100 for _ in range(700)]
    values += [Decimal("12.34")] * 150 + [None] * 20 + [Decimal("99999999.99")]
    rng.shuffle(values)
    return values


@pytest.mark.parametrize("seed", [1, 2])
def test_percentiles_match_brute_force(spark, seed):
    money = money_values(seed)
    rng = random.Random(seed)
    counts = [rng.choice([None, -3, 0, 1, 1, 2, 7, 2_000_000_000]) for _ in money]
    df = spark.createDataFrame(list(zip(money, counts)), "sales decimal(10,2), quantity int")
    row = percentile_frame(df, ["sales", "quantity"], PS).first()
    for column, values in (("sales", money), ("quantity", counts)):
        got = row[column]
        expected = [brute([None if v is None else Decimal(v) for v in values], p) for p in PS]
        assert [Decimal(x) for x in got["q"]] == expected
        present = [Decimal(v) for v in values if v is not None]
        assert got["n"] == len(present)
        assert Decimal(got["total"]) == sum(present)


def test_values_span_many_buckets(spark):
    width = 2 ** bucket_bits(T.DecimalType(10, 2))
    assert width < 10**6
    values = [(Decimal(i * width + 7) / 100,) for i in range(-40, 40)]
    df = spark.createDataFrame(values, "sales decimal(10,2)")
    got = percentile_frame(df, ["sales"], [0.5]).first()["sales"]["q"][0]
    assert Decimal(got) == brute([v for (v,) in values], 0.5)


def test_empty_and_single_value(spark):
    df = spark.createDataFrame([(None,), (Decimal("5.55"),)], "sales decimal(10,2)")
    assert Decimal(percentile_frame(df, ["sales"], [0.5]).first()["sales"]["q"][0]) == Decimal("5.55")
    empty = df.filter("sales is null")
    row = percentile_frame(empty, ["sales"], [0.5]).first()["sales"]
    assert row["q"][0] is None and row["n"] == 0


def test_medians_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.00"),), (Decimal("1.01"),), (Decimal("-1.01"),), (Decimal("-1.00"),)] * 1, "sales decimal(10,2)")
    median = stats.medians(df, ["sales"]).first()[0]
    expected = brute([Decimal("1.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("-1.00")], 0.5)
    assert median == expected.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
