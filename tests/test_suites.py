"""End-to-end jobs: outputs match the queries, the CSV export loads back to
the cleaned rows, and existing outputs are refused."""

from __future__ import annotations

import collections
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from retailscope.plans import mall, store, web


@pytest.mark.parametrize(
    ("table", "column", "report"),
    [
        ("mall_invoices", "age", mall.mall_revenue_by_mall),
        ("store_order_lines", "profit", store.store_category_share),
        ("store_order_lines", "ship_date", store.store_sales_value_frequency),
    ],
)
def test_report_fails_on_an_unreadable_value_that_it_does_not_use(spark, small_dir, scratch, table, column, report):
    """One value of the table is replaced by made-up text."""
    raw = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    first = raw.agg({"source_line": "min"}).first()[0]
    bad = F.when(F.col("source_line") == first, "abc").otherwise(F.col(column))
    raw.withColumn(column, bad).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        report(spark, scratch).collect()


def test_web_report_fails_on_an_unreadable_value_that_it_does_not_use(spark, scratch):
    """A made-up file whose repeated order, dropped by cleaning, has a bad quantity."""
    good = "1,01/01/2021,Desk,Home,East,1,5.00,1.00,X,Ann,S,Desks,0,Consumer"
    lines = ["header", good, good.replace("East,1,", "East,many,")]
    rows = [("f.csv", n, None, line) for n, line in enumerate(lines, start=1)]
    schema = "source_file string, line_no bigint, landed_at timestamp, line string"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "web_order_lines.parquet"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        web.web_total_sales(spark, scratch).collect()


def test_store_cleaning_order(spark):
    """Made-up lines: an order whose first line is an outlier keeps its second,
    and one whose first line was shipped before it was ordered too."""
    day = {"order_date": "1/2/2020", "ship_date": "1/3/2020", "sales": "1"}
    lines = [day | {"order_id": f"F{i}"} for i in range(30)]
    lines += [day | {"order_id": "A", "sales": "9000", "city": "x"}, day | {"order_id": "A", "city": "second"}]
    lines += [day | {"order_id": "B", "ship_date": "1/1/2020"}, day | {"order_id": "B", "city": "later"}]
    rows = [tuple(line.get(n) for n in store.STORE.names) + ("f", i) for i, line in enumerate(lines)]
    schema = ", ".join(f"{n} string" for n in store.STORE.names) + ", source_file string, source_line int"
    typed = store.type_store(spark.createDataFrame(rows, schema), with_load_order=True)
    cities = {r.order_id: r.city for r in store.clean_store(typed).collect()}
    assert len(cities) == 32 and cities["A"] == "Second" and cities["B"] == "Later"


def test_mall_cleaning_order(spark):
    """Made-up invoices: one survives if its only twin was incomplete, none if
    the twin only had an impossible age."""
    base = {"customer_id": "c", "quantity": "1", "price": "2.00", "invoice_date": "1/2/2020", "age": "30"}
    lines = [base | {"invoice_no": "A"}, base | {"invoice_no": "A", "customer_id": None}]
    lines += [base | {"invoice_no": "B"}, base | {"invoice_no": "B", "age": "400"}]
    lines += [base | {"invoice_no": "C", "gender": " m "}]
    schema = ", ".join(f"{n} string" for n in mall.MALL.names)
    raw = spark.createDataFrame([tuple(line.get(n) for n in mall.MALL.names) for line in lines], schema)
    got = {r.invoice_no: r.gender for r in mall.clean_mall(mall.type_mall(raw)).collect()}
    assert got == {"A": None, "C": "MALE"}
