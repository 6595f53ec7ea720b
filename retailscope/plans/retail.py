"""Reports that compare the mall, the store and the web shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.functions.numeric import round2
from retailscope.plans.mall import clean_mall_invoices
from retailscope.plans.store import clean_store_lines
from retailscope.plans.web import clean_web_orders


def monthly_sales(channels: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Orders and sales per channel and calendar month, with the sales of the
    same month a year before and the change in percent.

    ``channels`` maps a channel's name to its cleaned table and the names of
    its date and amount columns.  Each table is summed before the channels
    are put together, so the window only sees one row per month."""
    months = None
    for name, (clean, date, amount) in channels.items():
        part = clean.groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum(amount).cast("decimal(20,2)").alias("sales")
        )
        part = part.select(F.lit(name).alias("channel"), "*")
        months = part if months is None else months.unionByName(part)
    year_before = Window.partitionBy("channel", "month").orderBy("year").rangeBetween(-1, -1)
    prior = F.when(F.col("year").isNotNull(), F.max("sales").over(year_before))
    sales, before = F.col("sales"), F.col("prior_year_sales")
    return months.withColumn("prior_year_sales", prior).withColumn(
        "change_percent", F.when(before != 0, round2((sales - before) * 100 / before))
    )


def retail_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned mall, store and web sales month by month."""
    return monthly_sales(
        {
            "mall": (clean_mall_invoices(spark, data_dir), "invoice_date", "total_amount"),
            "store": (clean_store_lines(spark, data_dir), "order_date", "sales"),
            "web": (clean_web_orders(spark, data_dir), "order_date", "sales"),
        }
    )
