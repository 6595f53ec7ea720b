"""Hand-worked cases of the delay, age band and first order reports, and the
sales cube against a plain count."""

from __future__ import annotations

import collections
import itertools
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from retailscope.plans import cube, mall, store, web


def test_ship_delay(spark):
    rows = [("A", "N", date(2020, 1, 1), date(2020, 1, d)) for d in (1, 2, 5, 9)] + [("B", None, None, date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "ship_mode string, region string, order_date date, ship_date date")
    got = {tuple(r) for r in store.ship_delay(df).collect()}
    assert got == {("A", "N", 4, Decimal("3.25"), Decimal("2.50")), ("B", None, 0, None, None)}


def test_age_bands(spark):
    rows = [(a, "MALE", Decimal("1.50")) for a in (0, 9, 10, 100, None)]
    df = spark.createDataFrame(rows, "age int, gender string, total_amount decimal(10,2)")
    got = {(r.age_band, r.invoices, r.revenue) for r in mall.age_band_revenue(df).collect()}
    assert got == {(0, 2, Decimal("3.00")), (10, 1, Decimal("1.50")), (100, 1, Decimal("1.50")), (None, 1, Decimal("1.50"))}


def test_first_orders(spark):
    rows = [("Ann", date(2020, 1, 2)), ("Ann", None), ("Ann", date(2021, 1, 1)), (None, None)]
    df = spark.createDataFrame(rows, "customer_name string, order_date date")
    got = {tuple(r) for r in web.customer_first_orders(df).collect()}
    assert got == {("Ann", date(2020, 1, 2), date(2021, 1, 1), 3), (None, None, None, 1)}


def test_scores_of_equal_customers_are_equal(spark):
    """Six customers made up for the test; b / n is 0, 1/6, 1/6, 1/2, 2/3, 5/6."""
    revenue = [1, 2, 2, 3, 4, 5]
    rows = [(f"c{i}", date(2020, 1, 1), Decimal(r)) for i, r in enumerate(revenue)]
    df = spark.createDataFrame(rows, "customer_id string, invoice_date date, total_amount decimal(10,2)")
    got = sorted((r.customer_id, r.recency_score, r.frequency_score, r.revenue_score) for r in mall.customer_scores(df).collect())
    assert [g[1:] for g in got] == [(1, 1, s) for s in (1, 1, 1, 3, 4, 5)]


def test_pairs_ignore_repeated_lines(spark):
    rows = [("1", "x"), ("1", "x"), ("1", "y"), ("2", "x"), ("3", "y"), ("4", "z"), (None, "x"), (None, "y"), ("2", None)]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    assert [tuple(r) for r in store.bought_together(df).collect()] == [("x", "y", 1, 2, 2, 1.0)]


def test_cube_counts_customers_once_at_every_level(spark):
    """Against a plain count.  The orders are made up and hold NULLs; the
    orders themselves must not be repeated for every level."""
    rng = random.Random(3)

    def pick(*values):
        return rng.choice([*values, None])

    rows = [
        (date(rng.choice([2020, 2021]), rng.randint(1, 2), 1), pick("E", "W"), pick("S", "T"), pick("x", "y"), pick("A", "B"), pick("a", "b"), pick("Ann", "Bo", "Cy"), n)
        for n in range(120)
    ]
    names = "order_date date, region string, state string, city string, category string, sub_category string, customer_name string, quantity int"
    clean = spark.createDataFrame(rows, names).withColumns({c: F.col("quantity").cast("decimal(10,2)") for c in ("sales", "profit")})
    expected = collections.defaultdict(list)
    for day, region, state, city, category, sub, customer, quantity in rows:
        values = ((day.year, day.month), (region, state, city), (category, sub))
        for depths in itertools.product(*(range(len(v) + 1) for v in values)):
            key = tuple(x if i < d else None for v, d in zip(values, depths) for i, x in enumerate(v))
            expected[(*(list(levels)[d] for levels, d in zip((cube.TIME, cube.PLACE, cube.PRODUCT), depths)), *key)].append((customer, quantity))
    found = cube.sales_cube(clean)
    got = {tuple(r)[:10]: (r.orders, r.customers, r.total_sales, r.total_quantity) for r in found.collect()}
    assert got == {
        key: (len(x), len({c for c, _ in x} - {None}), sum(q for _, q in x), sum(q for _, q in x)) for key, x in expected.items()
    }
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
