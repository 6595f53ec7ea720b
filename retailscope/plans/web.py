"""Web orders: CSV line parsing, typing, audits, cleaning, KPIs and tiers.

The web shop delivers CSV files whose lines land as rows
``(source_file, line_no, landed_at, line)``.  The cleaning job skips each
file's header line, splits every other line into its 14 fields (a
malformed record fails the job), types them, keeps per ``order_id`` only the
first record by ``(landed_at, source_file, line_no)`` (NULL is one order id)
and then collapses white space and title-cases eight text columns.  Order
ids are integers, so ``000123`` and ``123`` are the same order.

Every function taking ``(spark, data_dir)`` reads ``web_order_lines`` from
``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.numeric import mean2
from retailscope.functions.parse import day_first_date, decimal_text, integer_text
from retailscope.functions.text import collapse_spaces, title_case
from retailscope.operators import audits, customers, reports
from retailscope.operators.casting import cast_columns
from retailscope.operators.cleaning import keep_first_per_key
from retailscope.schemas import WEB, WEB_HEADER, WEB_LABELS, WEB_REQUIRED
from retailscope.sources.tables import read_table
from retailscope.sources.web_lines import parse_web_lines, web_records

LOAD_ORDER = list(WEB.order_columns)
HIGH_SPENDER = 2600

# How each typed field is read from its raw text.
PARSERS = {
    "order_id": lambda c: integer_text(c, signed=False),
    "quantity": lambda c: integer_text(c, signed=False),
    "sales": lambda c: decimal_text(c),
    "profit": lambda c: decimal_text(c),
    "discount": lambda c: decimal_text(c),
    "order_date": lambda c: day_first_date(c),
}


def raw_web_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of the web shop's order files."""
    return read_table(spark, data_dir, WEB.name)


def type_web(records: DataFrame, *, with_load_order: bool = False) -> DataFrame:
    """The 14 fields typed; an unreadable value fails the job."""
    extra = LOAD_ORDER if with_load_order else []
    return cast_columns(records.select(*WEB.names, *extra), PARSERS)


def standardise_text(df: DataFrame) -> DataFrame:
    """Collapse white space and title-case the eight text columns; the empty
    string stays empty."""
    return df.withColumns({c: title_case(collapse_spaces(F.col(c))) for c in WEB_LABELS})


def clean_orders(typed: DataFrame) -> DataFrame:
    """Keep the first record of each order and standardise its text; 14 columns."""
    first = keep_first_per_key(typed, "order_id", LOAD_ORDER)
    return standardise_text(first).select(*WEB.names)


def clean_lines(lines: DataFrame) -> DataFrame:
    """The whole cleaning job from raw lines to one row per order."""
    return clean_orders(type_web(parse_web_lines(lines), with_load_order=True))


# -- queries over web_order_lines ---------------------------------------------------


def typed_web_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line parsed and typed: no record removed, text unchanged."""
    return type_web(parse_web_lines(raw_web_lines(spark, data_dir)))


def clean_web_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per web order."""
    return clean_lines(raw_web_lines(spark, data_dir))


def validate_web_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed data lines, then per field (named as in the header) the
    over-length and unreadable values among well-formed records."""
    return validation_of(raw_web_lines(spark, data_dir))


def validation_of(lines: DataFrame) -> DataFrame:
    """``(column_name, over_length, unparseable)``: first ``_record``, the
    data lines that are not one CSV record of 14 fields, then one row per
    header field counted over the well-formed records."""
    records = web_records(lines)
    aggs = [F.count_if(~F.col("well_formed")).alias("_record__bad")]
    for name in WEB.names:
        c = F.col(name)
        wf = F.col("well_formed") & c.isNotNull()
        aggs.append(F.count_if(wf & (F.length(c) > WEB.length_limit(name))).alias(f"{name}__long"))
        if name in PARSERS:
            aggs.append(F.count_if(wf & PARSERS[name](c).isNull()).alias(f"{name}__bad"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__bad"))
    one = records.agg(*aggs)
    rows = [
        F.struct(
            F.lit("_record").alias("column_name"),
            F.lit(0).cast("bigint").alias("over_length"),
            F.col("_record__bad").alias("unparseable"),
        )
    ] + [
        F.struct(
            F.lit(header).alias("column_name"),
            F.col(f"{name}__long").alias("over_length"),
            F.col(f"{name}__bad").alias("unparseable"),
        )
        for name, header in zip(WEB.names, WEB_HEADER)
    ]
    return one.select(F.inline(F.array(*rows)))


def web_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records missing an order id, date, category, region, sales, profit or product."""
    return audits.find_nulls(typed_web_records(spark, data_dir), WEB_REQUIRED)


def web_duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order ids held by more than one record, with their counts."""
    return audits.find_duplicate_keys(typed_web_records(spark, data_dir), "order_id")


# -- reports over the cleaned web orders -----------------------------------------


def total_sales(clean: DataFrame) -> DataFrame:
    """Total sales of the cleaned orders."""
    return reports.totals(clean, {"total_sales": "sales"})


def total_profit(clean: DataFrame) -> DataFrame:
    """Total profit of the cleaned orders."""
    return reports.totals(clean, {"total_profit": "profit"})


def profit_margin(clean: DataFrame) -> DataFrame:
    """Overall profit margin percent."""
    return reports.profit_margin(clean)


def avg_order_value(clean: DataFrame) -> DataFrame:
    """Exact mean sales per order."""
    return clean.agg(mean2(F.col("sales")).alias("avg_order_value"))


def total_orders(clean: DataFrame) -> DataFrame:
    """Number of orders with an order id."""
    return clean.agg(F.count("order_id").alias("total_orders"))


def repeat_customers(clean: DataFrame) -> DataFrame:
    """Customer names with more than one order, with their order counts."""
    return reports.key_counts(clean, "customer_name", "order_count")


def high_spender_count(clean: DataFrame) -> DataFrame:
    """Number of customer names whose sales exceed 2600."""
    return customers.high_spender_count(clean, "customer_name", "sales", HIGH_SPENDER)


def top_region_by_sales(clean: DataFrame) -> DataFrame:
    """The region with the highest sales."""
    return reports.top_k(clean, ["region"], "sales", "total_sales", 1)


def top_category_by_quantity(clean: DataFrame) -> DataFrame:
    """The category with the most units sold."""
    return reports.top_k(clean, ["category"], "quantity", "total_quantity", 1)


def top_category_by_profit(clean: DataFrame) -> DataFrame:
    """The category with the highest profit."""
    return reports.top_k(clean, ["category"], "profit", "total_profit", 1)


def monthly_sales_ranked(clean: DataFrame) -> DataFrame:
    """Sales per calendar month with all years pooled, highest first."""
    sums = {"total_sales": "sales"}
    return reports.period_totals(clean, "month", "order_date", sums).orderBy(
        *reports.descending("total_sales", ["month"])
    )


def order_spending_tiers(clean: DataFrame) -> DataFrame:
    """Every order with its customer's spending tier."""
    return customers.assign_spending_tier(clean, "customer_name", "sales")


def spending_tier_share(clean: DataFrame) -> DataFrame:
    """Distinct customers per spending tier and their share."""
    return customers.tier_share(customers.customer_tiers(clean, "customer_name", "sales"))


def approx_distinct_customers(clean: DataFrame) -> DataFrame:
    """Estimated number of distinct customer names (within about 1 percent)."""
    return clean.agg(F.approx_count_distinct("customer_name", 0.01).alias("customers"))


def customer_first_orders(clean: DataFrame) -> DataFrame:
    """First and last order date and number of orders per customer name."""
    return clean.groupBy("customer_name").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("order_count"),
    )


# Reports in the order the web analysis presents them.
REPORTS = {
    "web_total_sales": total_sales,
    "web_total_profit": total_profit,
    "web_profit_margin": profit_margin,
    "web_avg_order_value": avg_order_value,
    "web_total_orders": total_orders,
    "web_repeat_customers": repeat_customers,
    "web_high_spender_count": high_spender_count,
    "web_top_region_by_sales": top_region_by_sales,
    "web_top_category_by_quantity": top_category_by_quantity,
    "web_top_category_by_profit": top_category_by_profit,
    "web_monthly_sales_ranked": monthly_sales_ranked,
    "web_order_spending_tiers": order_spending_tiers,
    "web_spending_tier_share": spending_tier_share,
    "web_approx_distinct_customers": approx_distinct_customers,
    "web_customer_first_orders": customer_first_orders,
}


def _on_clean(report):
    """Turn a report over the cleaned orders into a query over ``data_dir``."""
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(clean_web_orders(spark, data_dir))

    query.__name__ = report.__name__
    query.__doc__ = f"{report.__name__} of the cleaned web orders read from ``data_dir``."
    return query


web_total_sales = _on_clean(total_sales)
web_total_profit = _on_clean(total_profit)
web_profit_margin = _on_clean(profit_margin)
web_avg_order_value = _on_clean(avg_order_value)
web_total_orders = _on_clean(total_orders)
web_repeat_customers = _on_clean(repeat_customers)
web_high_spender_count = _on_clean(high_spender_count)
web_top_region_by_sales = _on_clean(top_region_by_sales)
web_top_category_by_quantity = _on_clean(top_category_by_quantity)
web_top_category_by_profit = _on_clean(top_category_by_profit)
web_monthly_sales_ranked = _on_clean(monthly_sales_ranked)
web_order_spending_tiers = _on_clean(order_spending_tiers)
web_spending_tier_share = _on_clean(spending_tier_share)
web_approx_distinct_customers = _on_clean(approx_distinct_customers)
web_customer_first_orders = _on_clean(customer_first_orders)
