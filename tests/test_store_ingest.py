"""Cleaned store orders that follow landing files, against cleaning all files
at once.  The lines are made up."""

from __future__ import annotations

import collections
import os
import random

import pytest
from pyspark.sql import functions as F

from retailscope.plans import store
from retailscope.schemas import STORE
from retailscope.streaming import batches, store_ingest
from retailscope.streaming.store_ingest import FILE_SCHEMA, ingest_store_batch, read_store_orders


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


def lines(draw, file, count, top):
    """Lines of few orders, so that most recur in other files; some high
    sales, some shipped too early, some without an order id or sales."""
    for number in range(2, count + 2):
        values = dict.fromkeys(STORE.names, "x y")
        sales = None if draw.random() < 0.05 else f"{draw.uniform(1, 60):.2f}" if draw.random() < 0.8 else f"{draw.uniform(60, top):.2f}"
        day = draw.randrange(2, 28)
        values |= dict(row_id=str(number), order_id=None if draw.random() < 0.05 else f"SO-{draw.randrange(25):03}", sales=sales)
        values |= dict(order_date=f"3/{day}/2021", ship_date=f"3/{day + draw.choice([-1, 0, 2])}/2021", quantity="1", discount="0", profit="1")
        yield (*values.values(), file, number)


@pytest.mark.parametrize("fanout", [2, 8])
def test_every_batch_equals_cleaning_all_files(spark, scratch, monkeypatch, fanout):
    monkeypatch.setattr(batches, "FANOUT", fanout)
    monkeypatch.setattr(store_ingest, "BROADCAST_IDS", 10)
    draw = random.Random(fanout)
    # later files have higher and then lower values, so the limit moves both ways
    files = [list(lines(draw, f"f{9 - i}.csv", 40, top)) for i, top in enumerate((200, 2000, 100, 61))]
    limits = []
    for i in range(len(files)):
        ingest_store_batch(spark.createDataFrame(files[i], FILE_SCHEMA), i, scratch)
        landed = spark.createDataFrame([row for file in files[: i + 1] for row in file], FILE_SCHEMA)
        expected = store.clean_store(store.type_store(landed, with_load_order=True))
        assert bag(read_store_orders(spark, scratch)) == bag(expected)
        limits.append(batches.last_state(spark, scratch)["limit"])
    assert limits[0] < limits[1] > limits[3]


def test_files_without_sales_and_repeated_batches(spark, scratch):
    first = [r[:17] + (None,) + r[18:] for r in lines(random.Random(1), "a.csv", 5, 100)]
    more = list(lines(random.Random(2), "b.csv", 30, 500))
    ingest_store_batch(spark.createDataFrame(first, FILE_SCHEMA), 0, scratch)
    for _ in range(2):  # the second run follows a stop after the commit
        ingest_store_batch(spark.createDataFrame(more, FILE_SCHEMA), 1, scratch)
    expected = store.clean_store(store.type_store(spark.createDataFrame(first + more, FILE_SCHEMA), with_load_order=True))
    assert bag(read_store_orders(spark, scratch)) == bag(expected)


def test_stream_resumes_after_a_stop(spark, scratch):
    draw = random.Random(3)
    folders = [os.path.join(scratch, name) for name in ("landing", "out", "progress")]
    landed = []
    for round_files in (["a.csv", "b.csv"], ["c.csv"]):
        for file in round_files:
            rows = list(lines(draw, file, 20, 300))
            landed += rows
            spark.createDataFrame(rows, FILE_SCHEMA).coalesce(1).write.mode("append").parquet(folders[0])
        store_ingest.start_store_ingest(spark, *folders, files_per_batch=1).awaitTermination()
    expected = store.clean_store(store.type_store(spark.createDataFrame(landed, FILE_SCHEMA), with_load_order=True))
    assert bag(read_store_orders(spark, folders[1])) == bag(expected)
    assert batches.last_state(spark, folders[1])["batch"] == 2


def test_lines_are_typed_once(spark, scratch, monkeypatch):
    typed = spark.sparkContext.accumulator(0)

    def counted(value):
        typed.add(1)
        return value

    def type_store(raw, **options):
        return store.type_store(raw, **options).withColumn("row_id", F.udf(counted, "int")("row_id"))

    monkeypatch.setattr(store_ingest, "type_store", type_store)
    ingest_store_batch(spark.createDataFrame(list(lines(random.Random(4), "a.csv", 40, 300)), FILE_SCHEMA), 0, scratch)
    assert typed.value == 40
