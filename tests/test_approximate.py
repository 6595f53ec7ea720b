"""Approximate queries against the exact answers on the same data: distinct
counts within 5 percent, percentiles within 1 percent of n in rank."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailscope.plans import store, web
from retailscope.schemas import STORE_MEASURES


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_customer_estimates(spark, request, which):
    data_dir = request.getfixturevalue(which)
    for clean, approx in (
        (store.clean_store_lines(spark, data_dir), store.store_approx_distinct_customers(spark, data_dir)),
        (web.clean_web_orders(spark, data_dir), web.web_approx_distinct_customers(spark, data_dir)),
    ):
        exact = clean.select(F.count_distinct("customer_name")).first()[0]
        estimate = approx.first()["customers"]
        assert abs(estimate - exact) <= 0.05 * exact


def test_approximate_percentiles_stay_within_rank_tolerance(spark, odd_dir):
    clean = store.clean_store_lines(spark, odd_dir).cache()
    approx = {r["statistic"]: r for r in store.approx_describe_measures(clean).collect()}
    exact = {r["statistic"]: r for r in store.describe_measures(clean).collect()}
    for label, p in (("25th Percentile (Q1)", 0.25), ("Median", 0.5), ("75th Percentile (Q3)", 0.75)):
        for m in STORE_MEASURES:
            values = sorted(Decimal(r[0]) for r in clean.select(m).collect() if r[0] is not None)
            n, v, target = len(values), approx[label][m], p * (len(values) - 1)
            below = sum(1 for x in values if x < v - Decimal("0.005"))
            upto = sum(1 for x in values if x <= v + Decimal("0.005"))
            assert below <= target + 0.01 * n + 1 and upto >= target - 0.01 * n
    for label in ("Mean", "Standard Deviation", "Minimum", "Maximum"):
        assert approx[label] == exact[label]
