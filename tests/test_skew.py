"""Operators on inputs where one key holds a third of all rows: results stay
exact, and the plans combine rows per task before shuffling them."""

from __future__ import annotations

from decimal import Decimal

from retailscope.operators import cleaning, customers, reports


def skewed(spark, n=3000):
    hot = n // 3
    rows = [("HOT" if i < hot else (None if i % 97 == 0 else f"k{i % 500}"), f"f{i % 7}", i, Decimal(i % 50))
            for i in range(n)]
    return spark.createDataFrame(rows, "k string, file string, line int, sales decimal(10,2)"), rows


def test_keep_first_with_a_hot_key(spark):
    df, rows = skewed(spark)
    got = {r["k"]: (r["file"], r["line"]) for r in cleaning.keep_first_per_key(df, "k", ["file", "line"]).collect()}
    expected = {}
    for k, f, line, _ in sorted(rows, key=lambda r: (r[1], r[2])):
        expected.setdefault(k, (f, line))
    assert got == expected


def test_keep_first_limits_each_task_before_the_shuffle(spark):
    df, _ = skewed(spark)
    plan = cleaning.keep_first_per_key(df, "k", ["file", "line"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_drop_duplicated_keys_with_a_hot_key(spark):
    df, rows = skewed(spark)
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    expected = sorted(r[2] for r in rows if r[0] is None or counts[r[0]] == 1)
    got = sorted(r["line"] for r in cleaning.drop_duplicated_keys(df, "k").collect())
    assert got == expected


def test_tiers_and_totals_with_a_hot_customer(spark):
    df, rows = skewed(spark)
    orders = df.withColumnRenamed("k", "customer_name")
    tiered = customers.assign_spending_tier(orders)
    assert tiered.count() == len(rows)
    totals = {r["customer_name"]: r["total_sales"] for r in customers.customer_tiers(orders).collect()}
    assert totals["HOT"] == sum(r[3] for r in rows if r[0] == "HOT")
    sums = {r["customer_name"]: r["s"] for r in reports.sums_by(orders, "customer_name", {"s": "sales"}).collect()}
    assert sums == totals
