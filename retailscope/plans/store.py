"""Store order lines: typing, audits, cleaning and exploratory reports.

The cleaning job turns raw store order lines into one standardised row per
order.  In order, it

1. drops lines whose sales exceed mean + 3 sample standard deviations of all
   typed sales (NULL sales stay),
2. drops lines shipped before they were ordered (equal or NULL dates stay),
3. keeps per ``order_id`` only its first line in load order
   ``(source_file, source_line)``; NULL is one order id,

then collapses white space and title-cases nine label columns, and replaces
every character of ``product_name`` outside letters, digits and space by a
space before title-casing it.  Missing values, negative measures, future
dates, repeated row ids and profit outliers are only reported by the audits,
which all read the typed table before any removal.

Every function taking ``(spark, data_dir)`` reads ``store_order_lines`` from
``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.parse import decimal_text, integer_text, month_first_or_serial_date
from retailscope.functions.text import collapse_spaces, strip_to_alnum, title_case
from retailscope.functions.numeric import mean2
from retailscope.operators import audits, cleaning, reports, stats
from retailscope.operators import predicates as P
from retailscope.operators.casting import cast_columns, measured
from retailscope.operators.cleaning import keep_first_per_key
from retailscope.operators.steps import as_bool, step_counts, summarise_steps
from retailscope.operators.validation import refuse_over_length, validation_counts
from retailscope.schemas import STORE, STORE_LABELS, STORE_MEASURES, STORE_REQUIRED
from retailscope.session import checkpoint_base
from retailscope.sources.csv_io import load_csv
from retailscope.sources.tables import read_table

OUTLIER_SIGMAS = 3.0
HIGH_DISCOUNT = 0.2
TOP_K = 5
LOAD_ORDER = list(STORE.order_columns)

# How each typed column is read from its raw text.
PARSERS = {
    "row_id": lambda c: integer_text(c),
    "quantity": lambda c: integer_text(c),
    "sales": lambda c: decimal_text(c),
    "discount": lambda c: decimal_text(c),
    "profit": lambda c: decimal_text(c),
    "order_date": month_first_or_serial_date,
    "ship_date": month_first_or_serial_date,
}

STEPS = ("sales_outlier", "shipped_before_ordered", "repeated_order")


def raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw store order lines, every business value still text."""
    return read_table(spark, data_dir, STORE.name)


def load_store_csv(spark: SparkSession, path: str) -> DataFrame:
    """The raw store order lines from CSV files with a header row, in the
    order of the files.  A record without exactly 21 fields or with a value
    over its column's length fails the load."""
    lines = load_csv(spark, path, STORE.names, multi_line=True, line_order=True)
    return refuse_over_length(lines, STORE)


def type_store(raw: DataFrame, *, with_load_order: bool = False) -> DataFrame:
    """The 21 business columns typed; an unreadable value fails the job.
    ``with_load_order`` also keeps ``source_file`` and ``source_line``."""
    extra = LOAD_ORDER if with_load_order else []
    return cast_columns(raw.select(*STORE.names, *extra), PARSERS)


def standardise_text(df: DataFrame) -> DataFrame:
    """Collapse white space and title-case the label columns; reduce
    ``product_name`` to letters, digits and spaces and title-case it."""
    cleaned = {c: title_case(collapse_spaces(F.col(c))) for c in STORE_LABELS}
    cleaned["product_name"] = title_case(strip_to_alnum(F.col("product_name")))
    return df.withColumns(cleaned)


def clean_store(typed: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """The cleaning job on a typed table that still carries the load-order
    columns: one standardised row per order, 21 columns.  ``sales`` may hold
    the sales of all lines in a form that is cheaper to read again."""
    kept = cleaning.drop_upper_outliers(typed, "sales", OUTLIER_SIGMAS, measured=sales)
    kept = cleaning.drop_inverted_dates(kept, "order_date", "ship_date")
    first = keep_first_per_key(kept, "order_id", LOAD_ORDER)
    return standardise_text(first).select(*STORE.names)


def cleaning_summary(typed: DataFrame, sales: DataFrame | None = None) -> DataFrame:
    """Rows in, removed and out for each removal step, from one aggregation
    over the typed table.  The last step removes all lines of an order but
    one, i.e. the surviving lines minus the number of distinct order ids
    among them (NULL counting as one id)."""
    threshold = P.upper_outlier_threshold(typed if sales is None else sales, "sales", OUTLIER_SIGMAS)
    typed = typed.withColumn("outlier", as_bool(P.above("sales", threshold)))
    outlier = F.col("outlier")
    inverted = ~outlier & as_bool(P.shipped_before_ordered())
    alive = ~outlier & ~inverted
    order_ids = F.count_distinct(F.when(alive, F.col("order_id"))) + F.max(
        F.when(alive & F.col("order_id").isNull(), F.lit(1)).otherwise(F.lit(0))
    )
    parts = step_counts(
        typed,
        {
            0: F.count(F.lit(1)),
            1: F.count_if(outlier),
            2: F.count_if(inverted),
            3: F.count_if(alive) - order_ids,
        },
    )
    return summarise_steps(parts, STEPS)


# -- queries over store_order_lines --------------------------------------------


def typed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed store lines: no row removed, text unchanged."""
    return type_store(raw_store(spark, data_dir))


def clean_store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standardised row per order."""
    raw = raw_store(spark, data_dir)
    return clean_store(type_store(raw, with_load_order=True), measured(raw, "sales", PARSERS))


def store_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, removed and out for each removal step of the store cleaning."""
    raw = raw_store(spark, data_dir)
    return cleaning_summary(type_store(raw), measured(raw, "sales", PARSERS))


def validate_store_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: values over the length limit and values typing would refuse."""
    return validation_counts(raw_store(spark, data_dir), STORE, PARSERS)


def store_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines missing an order id, a date, a customer id, a postal code or a product id."""
    return audits.find_nulls(typed_store(spark, data_dir), STORE_REQUIRED)


def store_duplicate_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed row ids held by more than one line, with their counts."""
    return audits.find_duplicate_keys(typed_store(spark, data_dir), "row_id")


def store_duplicate_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids held by more than one line, with their counts."""
    return audits.find_duplicate_keys(typed_store(spark, data_dir), "order_id")


def store_future_dates(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Typed lines ordered or shipped after ``as_of`` (default today)."""
    return audits.find_future_dates(typed_store(spark, data_dir), ["order_date", "ship_date"], as_of)


def store_negative_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines with negative sales, quantity or discount; profit may be negative."""
    return audits.find_negatives(typed_store(spark, data_dir), ["sales", "quantity", "discount"])


def store_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines whose sales lie above mean + 3 sample standard deviations."""
    raw = raw_store(spark, data_dir)
    return audits.find_upper_outliers(type_store(raw), "sales", OUTLIER_SIGMAS, measured(raw, "sales", PARSERS))


def store_profit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines whose profit lies above mean + 3 sample standard deviations."""
    raw = raw_store(spark, data_dir)
    return audits.find_upper_outliers(type_store(raw), "profit", OUTLIER_SIGMAS, measured(raw, "profit", PARSERS))


def bought_together(typed: DataFrame) -> DataFrame:
    """Every pair of products found in the same order, with the orders that
    hold both or either, and the lift: how many times more often they meet
    than if products were spread over orders at random.

    Orders are first reduced to their distinct products, so a pair costs one
    row per order that really holds it, and pairs are counted per task before
    they are shuffled."""
    checkpoint_base(typed.sparkSession)
    baskets = typed.select("order_id", "product_id").dropna().distinct().checkpoint()
    left = baskets.withColumnRenamed("product_id", "product_a")
    right = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        left.join(right, "order_id")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_with_both"))
    )
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(orders.toDF(f"product_{side}", f"orders_with_{side}"), f"product_{side}")
    n = baskets.select(F.count_distinct("order_id")).scalar().cast("double")
    lift = F.col("orders_with_both") * n / (F.col("orders_with_a").cast("double") * F.col("orders_with_b"))
    return pairs.select(
        "product_a", "product_b", "orders_with_both", "orders_with_a", "orders_with_b", lift.alias("lift")
    )


def store_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, from all typed lines: cleaning would
    keep only one line of each order."""
    return bought_together(typed_store(spark, data_dir))


# -- reports over the cleaned store orders --------------------------------------
# Each report has a form taking the cleaned table, used by the report suite,
# and a query form that cleans the lines first.


def region_averages(clean: DataFrame) -> DataFrame:
    """Exact average sales, profit, quantity and discount per region."""
    return reports.averages_by(clean, "region", STORE_MEASURES)


def category_averages(clean: DataFrame) -> DataFrame:
    """Exact average sales and profit per category."""
    return reports.averages_by(clean, "category", ["sales", "profit"])


def ship_mode_averages(clean: DataFrame) -> DataFrame:
    """Exact average sales and profit per shipping mode."""
    return reports.averages_by(clean, "ship_mode", ["sales", "profit"])


def yearly_performance(clean: DataFrame) -> DataFrame:
    """Sales and profit per order year, earliest first."""
    sums = {"total_sales": "sales", "total_profit": "profit"}
    return reports.period_totals(clean, "year", "order_date", sums).orderBy(F.asc_nulls_last("year"))


def monthly_profit(clean: DataFrame) -> DataFrame:
    """Profit per calendar month with all years pooled."""
    sums = {"total_profit": "profit"}
    return reports.period_totals(clean, "month", "order_date", sums).orderBy(
        F.asc_nulls_last("month")
    )


def region_profit_margin(clean: DataFrame) -> DataFrame:
    """Sales, profit and margin percent per region, best margin first."""
    return reports.margin_by(clean, "region")


def discount_impact(clean: DataFrame) -> DataFrame:
    """Sales and profit of orders with a discount above 0.2 against all others."""
    return reports.band_totals(
        clean,
        "discount",
        HIGH_DISCOUNT,
        label="discount_category",
        above="High Discount",
        rest="Low Discount",
        sums={"total_sales": "sales", "total_profit": "profit"},
    )


def segment_performance(clean: DataFrame) -> DataFrame:
    """Sales and profit per segment, most profitable first."""
    return reports.performance_by(clean, "segment", with_quantity=False)


def country_performance(clean: DataFrame) -> DataFrame:
    """Sales, quantity and profit per country."""
    sums = {"total_sales": "sales", "total_quantity": "quantity", "total_profit": "profit"}
    return reports.sums_by(clean, "country", sums)


def state_performance(clean: DataFrame) -> DataFrame:
    """Sales, quantity and profit per state, most profitable first."""
    return reports.performance_by(clean, "state")


def city_performance(clean: DataFrame) -> DataFrame:
    """Sales, quantity and profit per city name, most profitable first."""
    return reports.performance_by(clean, "city")


def category_performance(clean: DataFrame) -> DataFrame:
    """Sales, quantity and profit per category, most profitable first."""
    return reports.performance_by(clean, "category")


def sub_category_performance(clean: DataFrame) -> DataFrame:
    """Sales, quantity and profit per sub-category, most profitable first."""
    return reports.performance_by(clean, "sub_category")


def overall_kpis(clean: DataFrame) -> DataFrame:
    """Sales and profit totals, non-NULL order ids and distinct customer names."""
    return clean.agg(
        F.sum("sales").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count("order_id").alias("total_order"),
        F.count_distinct("customer_name").alias("total_customers"),
    )


def totals(clean: DataFrame) -> DataFrame:
    """Total sales and profit."""
    return reports.totals(clean, {"total_sales": "sales", "total_profit": "profit"})


def medians(clean: DataFrame) -> DataFrame:
    """Exact medians of the four measures."""
    return stats.medians(clean, STORE_MEASURES)


def stddevs(clean: DataFrame) -> DataFrame:
    """Sample standard deviations of the four measures."""
    return stats.stddevs(clean, STORE_MEASURES)


def mean_median_gap(clean: DataFrame) -> DataFrame:
    """Exact mean minus exact median of each measure."""
    return stats.mean_median_gap(clean, STORE_MEASURES)


def describe_measures(clean: DataFrame) -> DataFrame:
    """The seven-row description of the four measures, exact."""
    return stats.describe_measures(clean, STORE_MEASURES)


def approx_describe_measures(clean: DataFrame) -> DataFrame:
    """The seven-row description with sketched percentiles, for very large inputs."""
    return stats.describe_measures(clean, STORE_MEASURES, approximate=True)


def approx_distinct_customers(clean: DataFrame) -> DataFrame:
    """Estimated number of distinct customer names (within about 1 percent)."""
    return clean.agg(F.approx_count_distinct("customer_name", 0.01).alias("customers"))


def sales_value_frequency(clean: DataFrame) -> DataFrame:
    """How many orders carry each exact sales value."""
    return reports.value_frequency(clean, "sales")


def category_share(clean: DataFrame) -> DataFrame:
    """Orders per category and their share of all orders."""
    return reports.row_share(clean, "category")


def segment_share(clean: DataFrame) -> DataFrame:
    """Orders per segment and their share of all orders."""
    return reports.row_share(clean, "segment")


def region_share(clean: DataFrame) -> DataFrame:
    """Orders per region and their share of all orders."""
    return reports.row_share(clean, "region")


def ship_mode_share(clean: DataFrame) -> DataFrame:
    """Orders per shipping mode and their share of all orders."""
    return reports.row_share(clean, "ship_mode")


def measure_profile(clean: DataFrame) -> DataFrame:
    """The one-row distinct-value profile of the four measures that serves
    the exact describe, medians and mean–median gap."""
    return stats.profile(clean, STORE_MEASURES)


def medians_of_profile(profile: DataFrame) -> DataFrame:
    """Medians from a measure profile."""
    return stats.medians_from_profile(profile, STORE_MEASURES)


def mean_median_gap_of_profile(profile: DataFrame) -> DataFrame:
    """Mean minus median from a measure profile."""
    return stats.gap_from_profile(profile, STORE_MEASURES)


def describe_of_profile(profile: DataFrame) -> DataFrame:
    """The seven-row description from a measure profile."""
    return stats.describe_from_profile(profile, STORE_MEASURES)


# Reports that are selections from ``measure_profile``.
PROFILE_REPORTS = {
    "store_medians": medians_of_profile,
    "store_mean_median_gap": mean_median_gap_of_profile,
    "store_describe_measures": describe_of_profile,
}


PRODUCT = ["category", "sub_category", "product_name"]


def top_products(clean: DataFrame) -> DataFrame:
    """The five products with the highest total profit."""
    return reports.top_k(clean, PRODUCT, "profit", "total_profit", TOP_K, highest=True)


def bottom_products(clean: DataFrame) -> DataFrame:
    """The five products with the lowest total profit."""
    return reports.top_k(clean, PRODUCT, "profit", "total_profit", TOP_K, highest=False)


def ship_delay(clean: DataFrame) -> DataFrame:
    """Days from order to shipment per ship mode and region: how many orders
    have both dates, and their mean and exact median delay."""
    days = F.datediff("ship_date", "order_date")
    return clean.groupBy("ship_mode", "region").agg(
        F.count(days).alias("orders"),
        mean2(days).cast("decimal(20,2)").alias("average_days"),
        F.percentile(days, 0.5).cast("decimal(20,2)").alias("median_days"),
    )


# Reports in the order the store analysis presents them.
REPORTS = {
    "store_overall_kpis": overall_kpis,
    "store_ship_delay": ship_delay,
    "store_totals": totals,
    "store_region_averages": region_averages,
    "store_medians": medians,
    "store_stddevs": stddevs,
    "store_mean_median_gap": mean_median_gap,
    "store_yearly_performance": yearly_performance,
    "store_monthly_profit": monthly_profit,
    "store_top_products": top_products,
    "store_bottom_products": bottom_products,
    "store_region_profit_margin": region_profit_margin,
    "store_discount_impact": discount_impact,
    "store_segment_performance": segment_performance,
    "store_country_performance": country_performance,
    "store_state_performance": state_performance,
    "store_city_performance": city_performance,
    "store_category_performance": category_performance,
    "store_category_share": category_share,
    "store_segment_share": segment_share,
    "store_region_share": region_share,
    "store_ship_mode_share": ship_mode_share,
    "store_sub_category_performance": sub_category_performance,
    "store_category_averages": category_averages,
    "store_ship_mode_averages": ship_mode_averages,
    "store_sales_value_frequency": sales_value_frequency,
    "store_describe_measures": describe_measures,
    "store_approx_describe_measures": approx_describe_measures,
    "store_approx_distinct_customers": approx_distinct_customers,
}


def _on_clean(report):
    """Turn a report over the cleaned orders into a query over ``data_dir``."""
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(clean_store_lines(spark, data_dir))

    query.__name__ = report.__name__
    query.__doc__ = f"{report.__name__} of the cleaned store orders read from ``data_dir``."
    return query


store_region_averages = _on_clean(region_averages)
store_category_averages = _on_clean(category_averages)
store_ship_mode_averages = _on_clean(ship_mode_averages)
store_yearly_performance = _on_clean(yearly_performance)
store_monthly_profit = _on_clean(monthly_profit)
store_region_profit_margin = _on_clean(region_profit_margin)
store_discount_impact = _on_clean(discount_impact)
store_segment_performance = _on_clean(segment_performance)
store_country_performance = _on_clean(country_performance)
store_state_performance = _on_clean(state_performance)
store_city_performance = _on_clean(city_performance)
store_category_performance = _on_clean(category_performance)
store_sub_category_performance = _on_clean(sub_category_performance)
store_overall_kpis = _on_clean(overall_kpis)
store_totals = _on_clean(totals)
store_medians = _on_clean(medians)
store_stddevs = _on_clean(stddevs)
store_mean_median_gap = _on_clean(mean_median_gap)
store_describe_measures = _on_clean(describe_measures)
store_approx_describe_measures = _on_clean(approx_describe_measures)
store_approx_distinct_customers = _on_clean(approx_distinct_customers)
store_sales_value_frequency = _on_clean(sales_value_frequency)
store_category_share = _on_clean(category_share)
store_segment_share = _on_clean(segment_share)
store_region_share = _on_clean(region_share)
store_ship_mode_share = _on_clean(ship_mode_share)
store_top_products = _on_clean(top_products)
store_bottom_products = _on_clean(bottom_products)
store_ship_delay = _on_clean(ship_delay)
