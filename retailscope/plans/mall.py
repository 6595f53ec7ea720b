"""Mall invoices: typing, audits, cleaning and reports.

The cleaning job turns raw mall invoice lines into one row per valid
invoice.  In order, it

1. drops rows missing a required value (invoice number, customer, quantity,
   price or date),
2. drops **every** row of an invoice number that still occurs more than
   once, keeping no copy,
3. drops ages outside 0 to 100 (a NULL age stays),
4. drops negative prices or quantities (zero stays),
5. standardises gender (upper case, outer spaces removed, ``M``/``MALE`` and
   ``F``/``FEMALE`` mapped to ``MALE`` and ``FEMALE``),
6. drops invoices dated after the as-of date (default today),
7. once, drops prices above mean + 3 sample standard deviations of the
   prices left,

and appends ``total_amount = price * quantity``.  The audits all look at the
typed table before anything is removed.

Every function taking ``(spark, data_dir)`` reads ``mall_invoices`` from
``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import percent_of
from retailscope.functions.parse import day_first_date, decimal_text, integer_text
from retailscope.functions.text import canonical_label, upper_trim
from retailscope.operators import audits, cleaning
from retailscope.operators import predicates as P
from retailscope.operators.casting import add_product, cast_columns
from retailscope.operators.quantiles import fifth_scores
from retailscope.operators.steps import as_bool, step_counts, summarise_steps
from retailscope.operators.validation import validation_counts
from retailscope.schemas import MALL, MALL_REQUIRED
from retailscope.session import checkpoint_base
from retailscope.sources.tables import read_table

AGE_RANGE = (0, 100)
OUTLIER_SIGMAS = 3.0

# How each typed column is read from its raw text.
PARSERS = {
    "age": lambda c: integer_text(c, outer_spaces=True),
    "quantity": lambda c: integer_text(c, outer_spaces=True),
    "price": lambda c: decimal_text(c),
    "invoice_date": lambda c: day_first_date(c),
}

# Upper-cased gender texts that stand for the two canonical labels.
GENDER_FORMS = {"MALE": ("M", "MALE"), "FEMALE": ("F", "FEMALE")}

STEPS = (
    "missing_required",
    "repeated_invoice",
    "age_out_of_range",
    "negative_value",
    "future_date",
    "price_outlier",
)


def raw_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw mall invoice lines, every business value still text."""
    return read_table(spark, data_dir, MALL.name)


def type_mall(raw: DataFrame) -> DataFrame:
    """The ten business columns typed; an unreadable value fails the job."""
    return cast_columns(raw.select(*MALL.names), PARSERS)


def standardise_gender(df: DataFrame) -> DataFrame:
    """Upper-case gender without outer spaces, then map the short and long
    forms of the two values to ``MALE`` and ``FEMALE``; others stay."""
    return df.withColumn("gender", canonical_label(upper_trim(F.col("gender")), GENDER_FORMS))


def _unique_invoices(typed: DataFrame) -> DataFrame:
    """Steps 1 and 2: complete rows whose invoice number occurs once."""
    return cleaning.drop_duplicated_keys(cleaning.drop_nulls(typed, MALL_REQUIRED), "invoice_no")


def _row_level_removals(df: DataFrame, as_of) -> DataFrame:
    """Steps 3, 4 and 6 (row-level) applied to the survivors of step 2."""
    df = cleaning.drop_out_of_range(df, "age", *AGE_RANGE)
    df = cleaning.drop_negatives(df, ["price", "quantity"])
    df = standardise_gender(df)
    return cleaning.drop_future_dates(df, ["invoice_date"], as_of)


def before_price_cut(typed: DataFrame, as_of=None) -> DataFrame:
    """The cleaned rows just before the price outlier cut."""
    return _row_level_removals(_unique_invoices(typed), as_of)


def clean_mall(typed: DataFrame, as_of=None) -> DataFrame:
    """The cleaning job on a typed table: one row per surviving invoice, with
    ``total_amount``."""
    cut = cleaning.drop_upper_outliers(before_price_cut(typed, as_of), "price", OUTLIER_SIGMAS)
    return add_product(cut, "total_amount", "price", "quantity")


def cleaning_summary(typed: DataFrame, as_of=None) -> DataFrame:
    """Rows in, removed and out for each removal step, in the job's order.

    The counts come from four aggregations over stages the job computes
    anyway: the typed table (input rows, step 1), the complete rows grouped
    by invoice (step 2), the unique invoices (steps 3 to 5) and the rows
    before the price cut (step 6).  Predicates are made mutually exclusive
    in step order, so each row is counted by the first step that removes it.
    """
    missing = as_bool(P.missing_any(MALL_REQUIRED))
    input_and_missing = step_counts(typed, {0: F.count(F.lit(1)), 1: F.count_if(missing)})

    per_invoice = typed.filter(~missing).groupBy("invoice_no").agg(F.count(F.lit(1)).alias("n"))
    repeated = step_counts(per_invoice, {2: F.sum(F.when(F.col("n") > 1, F.col("n")))})

    age = as_bool(P.out_of_range("age", *AGE_RANGE))
    negative = as_bool(P.negative_any(["price", "quantity"]))
    future = as_bool(P.after_any(["invoice_date"], as_of))
    row_level = step_counts(
        _unique_invoices(typed),
        {
            3: F.count_if(age),
            4: F.count_if(~age & negative),
            5: F.count_if(~age & ~negative & future),
        },
    )

    survivors = before_price_cut(typed, as_of)
    threshold = P.upper_outlier_threshold(survivors, "price", OUTLIER_SIGMAS)
    above = survivors.select(as_bool(P.above("price", threshold)).alias("above"))
    outliers = step_counts(above, {6: F.count_if("above")})

    parts = input_and_missing.unionByName(repeated).unionByName(row_level).unionByName(outliers)
    return summarise_steps(parts, STEPS)


# -- queries over mall_invoices -------------------------------------------------


def typed_mall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed mall invoices: no row removed, gender unchanged."""
    return type_mall(raw_mall(spark, data_dir))


def clean_mall_invoices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per valid invoice with its ``total_amount``."""
    return clean_mall(typed_mall(spark, data_dir), as_of)


def mall_cleaning_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many rows each removal step of the cleaning job takes."""
    return cleaning_summary(typed_mall(spark, data_dir), as_of)


def mall_iterative_price_outliers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Repeat the price cut of the cleaning job until a pass removes nothing,
    one row per pass."""
    return cleaning.upper_outlier_passes(before_price_cut(typed_mall(spark, data_dir), as_of), "price", OUTLIER_SIGMAS)


def mall_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoices missing an invoice number, customer, quantity, price or date."""
    return audits.find_nulls(typed_mall(spark, data_dir), MALL_REQUIRED)


def mall_duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers held by more than one typed row, with their counts (NULL is one value)."""
    return audits.find_duplicate_keys(typed_mall(spark, data_dir), "invoice_no")


def mall_age_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoices whose age lies below 0 or above 100; NULL ages are not listed."""
    return audits.find_out_of_range(typed_mall(spark, data_dir), "age", *AGE_RANGE)


def mall_negative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoices with a negative price or quantity."""
    return audits.find_negatives(typed_mall(spark, data_dir), ["price", "quantity"])


def mall_gender_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct raw gender texts, NULL included."""
    return audits.distinct_values(typed_mall(spark, data_dir), "gender")


def mall_padded_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoices whose gender starts or ends with a space."""
    return audits.find_padded(typed_mall(spark, data_dir), "gender")


def mall_future_invoices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Typed invoices dated after ``as_of`` (default today)."""
    return audits.find_future_dates(typed_mall(spark, data_dir), ["invoice_date"], as_of)


def mall_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoices priced above mean + 3 sample standard deviations of all prices."""
    return audits.find_upper_outliers(typed_mall(spark, data_dir), "price", OUTLIER_SIGMAS)


def validate_mall_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: values over 50 characters and values typing would refuse."""
    return validation_counts(raw_mall(spark, data_dir), MALL, PARSERS)


# -- reports over the cleaned mall invoices -------------------------------------
# Each report has a form taking the cleaned table, used by the mall job, and a
# query form that cleans the invoices first.


def _revenue_by(clean: DataFrame, key: str) -> DataFrame:
    """Invoices, units and revenue per value of ``key``."""
    return clean.groupBy(key).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )


def revenue_by_mall(clean: DataFrame) -> DataFrame:
    """Invoices, units and revenue per shopping mall."""
    return _revenue_by(clean, "shopping_mall")


def revenue_by_category(clean: DataFrame) -> DataFrame:
    """Invoices, units and revenue per product category."""
    return _revenue_by(clean, "category")


def payment_method_share(clean: DataFrame) -> DataFrame:
    """Invoices per payment method and their share of all invoices."""
    counts = clean.groupBy("payment_method").agg(F.count(F.lit(1)).alias("invoices"))
    total = counts.select(F.sum("invoices")).scalar()
    return counts.withColumn("percentage", percent_of(F.col("invoices"), total))


def monthly_revenue(clean: DataFrame) -> DataFrame:
    """Invoices and revenue per calendar month."""
    return (
        clean.groupBy(
            F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
        )
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("revenue"))
        .orderBy("year", "month")
    )


def repeat_customers(clean: DataFrame) -> DataFrame:
    """Customers with more than one invoice, with their invoices and spend."""
    return (
        clean.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("revenue"))
        .filter(F.col("invoices") > 1)
    )


def age_band_revenue(clean: DataFrame) -> DataFrame:
    """Invoices and revenue per ten-year age band, named by its lowest age,
    and gender.  Unknown ages are a band of their own."""
    return clean.groupBy((F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"), "gender").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").cast("decimal(20,2)").alias("revenue")
    )


def customer_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many customers of
    that cohort bought in the month, and their share of the cohort."""
    active = clean.select("customer_id", F.trunc("invoice_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = (
        active.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    # everyone buys in month 0, so the cohort's largest count is its size
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", size).withColumn(
        "retention_percent", percent_of(F.col("customers"), F.col("cohort_customers"))
    )


def customer_scores(clean: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of every customer, each scored from 1
    to 5 by the share of customers with a strictly smaller value."""
    checkpoint_base(clean.sparkSession)
    customers = (
        clean.groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("last_invoice_date"),
            F.count(F.lit(1)).alias("invoices"),
            F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        )
        .checkpoint()
    )
    values = customers.withColumn("last_day", F.unix_date("last_invoice_date"))
    measures = {"recency_score": "last_day", "frequency_score": "invoices", "revenue_score": "revenue"}
    scores = fifth_scores(values, list(measures.values()))
    return values.select(*customers.columns, *[scores[m].alias(name) for name, m in measures.items()])


REPORTS = {
    "mall_revenue_by_mall": revenue_by_mall,
    "mall_revenue_by_category": revenue_by_category,
    "mall_payment_method_share": payment_method_share,
    "mall_monthly_revenue": monthly_revenue,
    "mall_repeat_customers": repeat_customers,
    "mall_age_band_revenue": age_band_revenue,
    "mall_customer_retention": customer_retention,
    "mall_customer_scores": customer_scores,
}


def _on_clean(report):
    """Turn a report over the cleaned invoices into a query over ``data_dir``."""
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(clean_mall_invoices(spark, data_dir))

    query.__name__ = report.__name__
    query.__doc__ = f"{report.__name__} of the cleaned mall invoices read from ``data_dir``."
    return query


mall_revenue_by_mall = _on_clean(revenue_by_mall)
mall_revenue_by_category = _on_clean(revenue_by_category)
mall_payment_method_share = _on_clean(payment_method_share)
mall_monthly_revenue = _on_clean(monthly_revenue)
mall_repeat_customers = _on_clean(repeat_customers)
mall_age_band_revenue = _on_clean(age_band_revenue)
mall_customer_retention = _on_clean(customer_retention)
mall_customer_scores = _on_clean(customer_scores)
