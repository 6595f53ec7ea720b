"""Customer-level reports: spending tiers, repeat and high-value customers.

Customer totals are one aggregation (partial sums before the shuffle).  The
tier goes back to the orders with an equi-join on the customer; no side is
forced to broadcast, since the number of customers grows with the data.
Spark's adaptive execution picks a broadcast at run time when the measured
totals are small, and splits a skewed customer partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import percent_of

LOW_LIMIT = 70000
MEDIUM_RANGE = (70001, 100000)


def spending_tier(total: Column, low: float = LOW_LIMIT, medium: tuple = MEDIUM_RANGE) -> Column:
    """``LOW`` up to ``low``; ``MEDIUM`` from ``medium[0]`` to ``medium[1]``
    inclusive; otherwise ``HIGH``.  With the default bounds a total strictly
    between 70000 and 70001, or a NULL total, is ``HIGH``; passing
    ``medium=(70000, 100000)`` closes that gap."""
    return (
        F.when(total <= low, F.lit("LOW"))
        .when(total.between(*medium), F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )


def customer_totals(df: DataFrame, customer: str, amount: str, name: str = "total_sales") -> DataFrame:
    """One row per customer value (NULL is one group) with the sum of ``amount``."""
    return df.groupBy(customer).agg(F.sum(amount).alias(name))


def customer_tiers(
    df: DataFrame,
    customer: str = "customer_name",
    amount: str = "sales",
    *,
    low: float = LOW_LIMIT,
    medium: tuple = MEDIUM_RANGE,
) -> DataFrame:
    """One row per customer: ``total_sales`` and ``spending_category``.  The
    NULL customer keeps a NULL tier."""
    totals = customer_totals(df, customer, amount)
    tier = F.when(F.col(customer).isNotNull(), spending_tier(F.col("total_sales"), low, medium))
    return totals.withColumn("spending_category", tier)


def assign_spending_tier(
    df: DataFrame,
    customer: str = "customer_name",
    amount: str = "sales",
    *,
    low: float = LOW_LIMIT,
    medium: tuple = MEDIUM_RANGE,
) -> DataFrame:
    """Append ``spending_category`` to every row from its customer's total of
    ``amount``.  Rows with a NULL customer get a NULL tier; the row count and
    the column order of ``df`` are kept."""
    tiers = (
        customer_tiers(df, customer, amount, low=low, medium=medium)
        .filter(F.col(customer).isNotNull())
        .select(customer, "spending_category")
    )
    return df.join(tiers, on=customer, how="left").select(*df.columns, "spending_category")


def tier_share(tiers: DataFrame, customer: str = "customer_name") -> DataFrame:
    """``(spending_category, total_customers, percentage)`` from one row per
    customer: distinct non-NULL customers per tier over all of them.  The
    NULL tier, present when a customer is NULL, has 0 and 0.00."""
    counts = tiers.groupBy("spending_category").agg(F.count(customer).alias("total_customers"))
    # one task suffices for the window: there is one row per tier
    everyone = F.sum("total_customers").over(Window.partitionBy())
    share = F.coalesce(percent_of(F.col("total_customers"), everyone), F.lit(0).cast("decimal(20,2)"))
    return counts.withColumn("percentage", share)


def high_spender_count(
    df: DataFrame, customer: str = "customer_name", amount: str = "sales", threshold: float = 2600
) -> DataFrame:
    """One row: the number of customer groups (the NULL customer is one) whose
    total of ``amount`` is strictly above ``threshold``."""
    totals = customer_totals(df, customer, amount)
    return totals.agg(
        F.count_if(F.col("total_sales") > threshold).alias(f"customers_more_than_{int(threshold)}")
    )
