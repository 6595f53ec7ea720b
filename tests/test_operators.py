"""Operators on small hand-built tables with hand-worked expected values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from retailscope.functions.numeric import keep
from retailscope.operators import audits, cleaning, customers, reports, stats
from retailscope.operators import predicates as P

D = Decimal


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_audit_and_removal_split_the_input(spark):
    df = spark.createDataFrame([(a,) for a in [-1, 0, 100, 101, None]], "age int")
    listed = rows(audits.find_out_of_range(df, "age", 0, 100))
    kept = rows(cleaning.drop_out_of_range(df, "age", 0, 100))
    assert sorted(listed) == [(-1,), (101,)]
    assert sorted(kept, key=lambda r: (r[0] is None, r[0] or 0)) == [(0,), (100,), (None,)]


def test_future_dates_with_pinned_as_of(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),), (None,)], "d date")
    kept = rows(cleaning.drop_future_dates(df, ["d"], as_of="2024-01-01"))
    assert kept == [(dt.date(2024, 1, 1),), (None,)]


def test_inverted_dates_keep_equal_and_null(spark):
    day = dt.date(2020, 5, 5)
    df = spark.createDataFrame(
        [(day, dt.date(2020, 5, 4)), (day, day), (day, None)], "order_date date, ship_date date"
    )
    assert len(rows(cleaning.drop_inverted_dates(df, "order_date", "ship_date"))) == 2


@pytest.mark.parametrize(
    "values, removed",
    [
        ([10] * 10 + [1000], [1000]),
        ([10] * 9 + [1000], []),
        ([10], []),
        ([10] * 20 + [100, 1000], [1000]),
    ],
)
def test_upper_outliers_one_pass(spark, values, removed):
    df = spark.createDataFrame([(D(v),) for v in values], "price decimal(10,2)")
    kept = [r[0] for r in cleaning.drop_upper_outliers(df, "price").collect()]
    assert sorted(kept) == sorted(D(v) for v in values if v not in removed)


def test_upper_outlier_passes_match_brute_force(spark):
    import statistics

    values = [10] * 20 + [100, 1000, 55, 12, 11, 9, 300, None]
    df = spark.createDataFrame([(None if v is None else D(v),) for v in values], "price decimal(10,2)")
    got = rows(cleaning.upper_outlier_passes(df, "price"))

    current, expected = list(values), []
    while True:
        present = [v for v in current if v is not None]
        threshold = statistics.mean(present) + 3 * statistics.stdev(present)
        kept = [v for v in current if v is None or v <= threshold]
        expected.append((len(expected) + 1, threshold, len(current), len(current) - len(kept)))
        if len(kept) == len(current):
            break
        current = kept
    assert [(p, n, r) for p, _, n, r in got] == [(p, n, r) for p, _, n, r in expected]
    assert all(abs(a[1] - b[1]) < 1e-9 for a, b in zip(got, expected))
    assert got[0][3] == 1 and got[1][3] == 1 and got[-1][3] == 0


def test_drop_duplicated_keys_keeps_no_copy(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4), (None, 5)], "k string, v int")
    got = sorted(rows(cleaning.drop_duplicated_keys(df, "k")), key=lambda r: r[1])
    assert got == [("B", 3), (None, 4), (None, 5)]


def test_keep_first_per_key_follows_the_given_order(spark):
    df = spark.createDataFrame(
        [("A", "f1", 2), ("A", "f1", 1), ("B", "f0", 9), (None, "f2", 1), (None, "f1", 7)],
        "k string, file string, line int",
    )
    got = sorted(rows(cleaning.keep_first_per_key(df, "k", ["file", "line"])), key=str)
    assert got == sorted([("A", "f1", 1), ("B", "f0", 9), (None, "f1", 7)], key=str)


def test_keep_first_is_stable_under_repartitioning(spark):
    data = [(f"k{i % 7}", f"f{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(data, "k string, file string, line int")
    one = sorted(rows(cleaning.keep_first_per_key(df, "k", ["file", "line"])))
    many = sorted(rows(cleaning.keep_first_per_key(df.repartition(13), "k", ["file", "line"])))
    assert one == many


def test_exact_mean_of_many_zeros(spark):
    df = spark.createDataFrame([(D("100.00"),)] + [(D("0.00"),)] * 20000, "sales decimal(10,2)")
    got = rows(reports.averages_by(df.withColumn("g", F.lit("x")), "g", ["sales"]))
    assert got == [("x", D("0.00"))]


def test_median_of_two_cents_rounds_up(spark):
    df = spark.createDataFrame([(D("1.00"),), (D("1.01"),)], "sales decimal(10,2)")
    assert rows(stats.medians(df, ["sales"])) == [(D("1.01"),)]


def test_margin_with_zero_sales_fails(spark):
    df = spark.createDataFrame(
        [(D("5"), D("1")), (D("-5"), D("1"))], "sales decimal(10,2), profit decimal(10,2)"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        reports.profit_margin(df).collect()


def test_top_k_ranks_null_total_first(spark):
    df = spark.createDataFrame(
        [("East", D("5")), ("West", D("5"))], "region string, sales decimal(10,2)"
    )
    assert rows(reports.top_k(df, ["region"], "sales", "total_sales", 1)) == [("East", D("5.00"))]
    with_null = df.union(spark.createDataFrame([("North", None)], df.schema))
    assert rows(reports.top_k(with_null, ["region"], "sales", "total_sales", 1)) == [("North", None)]
    lowest = rows(reports.top_k(with_null, ["region"], "sales", "total_sales", 3, highest=False))
    assert lowest == [("East", D("5.00")), ("West", D("5.00")), ("North", None)]


def test_high_spender_count_counts_the_null_name(spark):
    df = spark.createDataFrame(
        [("a", D("2600.00")), ("b", D("2600.01")), (None, D("3000.00")), ("c", None)],
        "customer_name string, sales decimal(10,2)",
    )
    assert rows(customers.high_spender_count(df)) == [(2,)]


TIER_TOTALS = ["70000.00", "70000.01", "70000.99", "70001.00", "100000.00", "100000.01"]


def tier_orders(spark):
    data = [(f"c{i}", D(t)) for i, t in enumerate(TIER_TOTALS)] + [(None, D("5.00"))]
    return spark.createDataFrame(data, "customer_name string, sales decimal(10,2)")


def test_spending_tiers_reproduce_the_gap(spark):
    tiered = customers.assign_spending_tier(tier_orders(spark))
    got = dict((r[0], r[2]) for r in tiered.collect())
    assert [got[f"c{i}"] for i in range(6)] == ["LOW", "HIGH", "HIGH", "MEDIUM", "MEDIUM", "HIGH"]
    assert got[None] is None
    assert tiered.count() == 7


def test_spending_tier_share(spark):
    share = customers.tier_share(customers.customer_tiers(tier_orders(spark)))
    got = sorted(rows(share), key=lambda r: str(r[0]))
    assert got == [
        ("HIGH", 3, D("50.00")),
        ("LOW", 1, D("16.67")),
        ("MEDIUM", 2, D("33.33")),
        (None, 0, D("0.00")),
    ]


def four_orders(spark):
    data = [
        (dt.date(2016, 1, 5), "East", "Furniture", D("10.00"), D("-5.00"), 1, D("0.00")),
        (dt.date(2017, 1, 9), "East", "Furniture", D("20.00"), D("2.00"), 2, D("0.20")),
        (dt.date(2016, 2, 1), "West", "Furniture", D("30.00"), D("6.00"), 3, D("0.21")),
        (dt.date(2017, 3, 1), "West", "Technology", D("100.00"), D("25.00"), 6, D("0.50")),
    ]
    schema = (
        "order_date date, region string, category string, sales decimal(10,2), "
        "profit decimal(10,2), quantity int, discount decimal(10,2)"
    )
    return spark.createDataFrame(data, schema)


MEASURES = ["sales", "profit", "quantity", "discount"]


def test_describe_measures_on_four_orders(spark):
    got = {r[0]: tuple(r[1:]) for r in stats.describe_measures(four_orders(spark), MEASURES).collect()}
    expect = {
        "Mean": ("40.00", "7.00", "3.00", "0.23"),
        "Median": ("25.00", "4.00", "2.50", "0.21"),
        "Standard Deviation": ("40.82", "12.83", "2.16", "0.21"),
        "Minimum": ("10.00", "-5.00", "1.00", "0.00"),
        "25th Percentile (Q1)": ("17.50", "0.25", "1.75", "0.15"),
        "75th Percentile (Q3)": ("47.50", "10.75", "3.75", "0.28"),
        "Maximum": ("100.00", "25.00", "6.00", "0.50"),
    }
    assert got == {k: tuple(D(x) for x in v) for k, v in expect.items()}


def test_reports_on_four_orders(spark):
    df = four_orders(spark)
    assert rows(reports.profit_margin(df)) == [(D("17.50"),)]
    assert rows(stats.mean_median_gap(df, MEASURES)) == [(D("15.00"), D("3.00"), D("0.50"), D("0.02"))]
    yearly = reports.period_totals(df, "year", "order_date", {"s": "sales", "p": "profit"}).orderBy("year")
    assert rows(yearly) == [(2016, D("40.00"), D("1.00")), (2017, D("120.00"), D("27.00"))]
    assert rows(reports.margin_by(df, "region")) == [
        ("West", D("130.00"), D("31.00"), D("23.85")),
        ("East", D("30.00"), D("-3.00"), D("-10.00")),
    ]
    bands = reports.band_totals(
        df, "discount", 0.2, label="b", above="High", rest="Low", sums={"s": "sales", "p": "profit"}
    )
    assert sorted(rows(bands)) == [("High", D("130.00"), D("31.00")), ("Low", D("30.00"), D("-3.00"))]
    assert rows(reports.row_share(df, "category")) == [
        ("Furniture", 3, D("75.00")),
        ("Technology", 1, D("25.00")),
    ]


def test_empty_table_gives_null_sums_and_seven_null_rows(spark):
    df = four_orders(spark).limit(0)
    assert rows(reports.totals(df, {"s": "sales", "p": "profit"})) == [(None, None)]
    described = rows(stats.describe_measures(df, MEASURES))
    assert len(described) == 7 and all(v is None for r in described for v in r[1:])


def test_keep_treats_null_as_not_true(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert rows(df.filter(keep(F.col("v") > 2))) == [(1,), (None,)]
    assert rows(df.filter(P.negative_any(["v"]))) == []
