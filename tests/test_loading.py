"""Loading that sets bad records aside.  All records are made up; many are
deliberately broken."""

from __future__ import annotations

import collections
import json
import os

import pytest
from pyspark.sql import DataFrameWriter

from retailscope.operators import quarantine
from retailscope.operators.quarantine import file_accounts, read_accepted, read_rejected, write_sorted_out
from retailscope.plans import loading, mall, store, web
from retailscope.schemas import MALL, STORE, WEB

GOOD = '7,3/4/2021,Pen,Office,West,2,3.5,1.25,Peru,Ana,Lima,Pens,0.1,Home'


def reasons(row):
    return {(f["column_name"], f["fault"]) for f in row["faults"]}


@pytest.fixture()
def folder(spark, scratch, small_dir):
    """A few broken records in each table."""
    invoices = [
        ("I1", "C1", "F", "30", "Toys", "2", "9.50", "Cash", "1/2/2021", "Mall", "a.csv", 2),
        ("I2", "C2", "F", "old", "Toys", "2", "9,50", "Cash", "31/2/2021", "M" * 51, "a.csv", 3),
        ("I3", None, None, None, None, None, None, None, None, None, "b.csv", 2),
    ]
    lines = [
        ("w1.csv", 1, "header"), ("w1.csv", 2, GOOD), ("w1.csv", 3, GOOD + ",more"), ("w1.csv", 4, '7,"open'),
        ("w1.csv", 5, GOOD.replace("7,3/4", "x,3/4").replace("Pen,", "P" * 60 + ",")), ("w2.csv", 1, "header"), ("w3.csv", 1, "header"), ("w3.csv", 2, None),
    ]
    mall_names = ", ".join(f"{c} string" for c in MALL.names) + ", source_file string, source_line long"
    spark.createDataFrame(invoices, mall_names).write.parquet(f"{scratch}/mall_invoices.parquet")
    web_rows = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    web_rows.selectExpr("*", "timestamp'2021-01-01' AS landed_at").write.parquet(f"{scratch}/web_order_lines.parquet")
    spark.read.parquet(os.path.join(small_dir, "store_order_lines.parquet")).write.parquet(f"{scratch}/store_order_lines.parquet")
    return scratch


def test_bad_records_are_set_aside_with_every_reason(spark, folder):
    out = f"{folder}/out"
    accounts = {(r.source, r.source_file): tuple(r)[2:] for r in loading.load_all(spark, folder, out).collect()}
    assert accounts["mall", "a.csv"] == (2, 1, 1, 0, 1, 1) and accounts["mall", "b.csv"] == (1, 1, 0, 0, 0, 0)
    assert accounts["web", "w1.csv"] == (4, 1, 3, 2, 1, 1)
    assert accounts["web", "w2.csv"] == (0,) * 6 and accounts["web", "w3.csv"] == (1, 0, 1, 1, 0, 0)
    bad = read_rejected(spark, f"{out}/mall", MALL).collect()
    assert [r.source_line for r in bad] == [3] and json.loads(bad[0].original)["price"] == "9,50"
    assert reasons(bad[0]) == {
        ("age", "unparseable"), ("price", "unparseable"), ("invoice_date", "unparseable"), ("shopping_mall", "over_length"),
    }
    bad = {(r.source_file, r.line_no): r for r in read_rejected(spark, f"{out}/web", WEB).collect()}
    assert bad["w1.csv", 3].original == GOOD + ",more" and reasons(bad["w1.csv", 3]) == {(None, "malformed")}
    assert reasons(bad["w1.csv", 5]) == {("order_id", "unparseable"), ("product_name", "over_length")}
    good = read_accepted(spark, f"{out}/web", WEB)
    assert [r.order_id for r in web.clean_orders(good).collect()] == [7]
    assert read_accepted(spark, f"{out}/mall", MALL).count() == 2


def test_accepted_records_are_cleaned_as_usual(spark, folder, small_dir):
    loading.load_all(spark, folder, f"{folder}/out")
    accepted = read_accepted(spark, f"{folder}/out/store", STORE)
    rejected = read_rejected(spark, f"{folder}/out/store", STORE)
    assert rejected.count() == 0
    got = collections.Counter(map(tuple, store.clean_store(accepted).collect()))
    assert got == collections.Counter(map(tuple, store.clean_store_lines(spark, small_dir).collect()))


def test_empty_inputs(spark, folder):
    sorted_out = loading.sort_out_mall(mall.raw_mall(spark, folder).limit(0))
    assert file_accounts(write_sorted_out(sorted_out, f"{folder}/none")).count() == 0
    assert read_accepted(spark, f"{folder}/none", MALL).count() == read_rejected(spark, f"{folder}/none", MALL).count() == 0


def test_records_are_set_apart_without_a_sort(spark, scratch, monkeypatch):
    limits, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **options):
        limits.append(spark.conf.get(quarantine.OPEN_FILES))
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(quarantine.OPEN_FILES)
    records = spark.range(10).selectExpr("id", "id % 2 = 0 AS accepted")
    written = quarantine.write_sorted_out(records, scratch + "/out")
    assert limits == ["2"] and spark.conf.get(quarantine.OPEN_FILES) == before
    assert sorted(written.collect()) == sorted(records.collect())
