"""Incremental ingest of landing web order files: exactly once across
restarts and failures, and the same final result as the batch job."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException

from retailscope.operators import customers
from retailscope.plans import web
from retailscope.streaming import (
    ingest_batch,
    landing_stream,
    read_customer_tiers,
    read_monthly_sales,
    read_orders,
    start_web_ingest,
)
from retailscope.streaming import batches, web_ingest
from retailscope.streaming.web_ingest import LINES_SCHEMA

HEADER = (
    "Order_id,Order_Date,Product_Name,Category,Region,Quantity,Sales,Profit,Country,"
    "Customer_Name,State,sub_category,discount,segment"
)

# Web order files made up for the test: a re-sent order, a zero-padded id,
# a NULL customer, two copies of one order inside a file, an order without
# an id sent twice and a late file.
FILES = [
    (
        "f1.csv",
        dt.datetime(2021, 1, 2, 8),
        [
            '1,01/01/2021,"Desk, oak",Home,East,1,100.00,10.00,X,ann  lee,S,Desks,0,Consumer',
            "2,02/01/2021,Lamp,Home,West,2,50.50,5.00,X,ANN LEE,S,Lamps,0.1,Consumer",
            "3,03/01/2021,Pen,Office,East,3,5.25,1.00,X,,S,Pens,0,",
        ],
    ),
    (
        "f2.csv",
        dt.datetime(2021, 2, 2, 8),
        [
            "2,02/01/2021,Lamp,Home,West,9,50.50,5.00,X,Ann Lee,S,Lamps,0.1,Consumer",
            "4,15/02/2021,Chair,Home,South,1,70000.50,9.00,X,bo,S,Chairs,0,Corporate",
            '000000000001,01/01/2021,Desk,Home,East,5,1.00,1.00,X,ann lee,S,Desks,0,""',
        ],
    ),
    (
        "f3.csv",
        dt.datetime(2021, 3, 2, 8),
        [
            "5,01/03/2021,Cup,Home,North,1,,2.00,X,cy,S,Cups,0,Consumer",
            "6,02/03/2021,Mug,Home,North,1,8.00,2.00,X,cy,S,Cups,0,Consumer",
            "6,02/03/2021,Mug,Home,North,4,9.00,2.00,X,cy,S,Cups,0,Consumer",
            ",04/03/2021,Vase,Home,North,1,3.00,1.00,X,cy,S,Vases,0,Consumer",
        ],
    ),
    (
        "f4.csv",
        dt.datetime(2021, 4, 20, 8),
        [
            "7,28/02/2021,Fan,Home,East,1,30.00,3.00,X,bo,S,Fans,0,Corporate",
            "3,03/01/2021,Pen,Office,East,3,6.00,1.00,X,dee,S,Pens,0,",
            ",05/03/2021,Vase,Home,East,2,4.00,1.00,X,dee,S,Vases,0,Consumer",
        ],
    ),
]


def file_rows(name, landed, lines):
    return [(name, n, landed, line) for n, line in enumerate([HEADER, *lines], start=1)]


def land(spark, landing, index):
    """Land file ``index`` of FILES: write it aside, then move the finished
    Parquet file into the landing folder, its modification time following
    the landing order."""
    name, landed, lines = FILES[index]
    staging = os.path.join(os.path.dirname(landing), "staging", name)
    spark.createDataFrame(file_rows(name, landed, lines), LINES_SCHEMA).coalesce(1).write.parquet(staging)
    os.makedirs(landing, exist_ok=True)
    (part,) = [p for p in os.listdir(staging) if p.endswith(".parquet")]
    target = os.path.join(landing, name.replace(".csv", ".parquet"))
    os.rename(os.path.join(staging, part), target)
    stamp = 1_600_000_000 + index
    os.utime(target, (stamp, stamp))


def all_lines(spark, files=FILES):
    rows = [r for name, landed, lines in files for r in file_rows(name, landed, lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def check_final(spark, output, files=FILES):
    batch = web.clean_lines(all_lines(spark, files))
    assert bag(read_orders(spark, output)) == bag(batch)
    assert [tuple(r) for r in read_monthly_sales(spark, output).collect()] == [
        tuple(r) for r in web.monthly_sales_ranked(batch).collect()
    ]
    tiers = customers.customer_tiers(batch).filter("customer_name is not null")
    assert bag(read_customer_tiers(spark, output)) == bag(tiers)


def run(spark, landing, output, checkpoint, files_per_batch=1):
    query = start_web_ingest(spark, landing, output, checkpoint, files_per_batch=files_per_batch)
    query.awaitTermination()


def test_restart_resumes_after_last_batch(spark, scratch):
    landing, output, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    land(spark, landing, 0)
    land(spark, landing, 1)
    run(spark, landing, output, checkpoint)
    first = bag(read_orders(spark, output))
    assert [r[0] for r in first] == [1, 2, 3, 4]
    land(spark, landing, 2)
    land(spark, landing, 3)
    run(spark, landing, output, checkpoint)
    orders = {r[0]: r for r in read_orders(spark, output).collect()}
    assert sorted(orders, key=lambda k: (k is None, k or 0)) == [1, 2, 3, 4, 5, 6, 7, None]
    assert orders[None]["quantity"] == 1
    assert orders[2]["quantity"] == 2
    assert orders[6]["quantity"] == 1
    assert orders[3]["customer_name"] is None
    assert orders[1]["customer_name"] == "Ann Lee"
    check_final(spark, output)


def test_failed_batch_is_redone_without_double_counting(spark, scratch):
    landing, output, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    for i in range(len(FILES)):
        land(spark, landing, i)

    def crash_after_writing(batch, batch_id):
        ingest_batch(batch, batch_id, output)
        if batch_id == 2:
            raise RuntimeError("simulated failure after the batch wrote its tables")

    query = (
        landing_stream(spark, landing, 1)
        .writeStream.foreachBatch(crash_after_writing)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    run(spark, landing, output, checkpoint)
    check_final(spark, output)


def test_many_files_per_batch_give_the_same_result(spark, scratch):
    landing, output, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    for i in range(len(FILES)):
        land(spark, landing, i)
    run(spark, landing, output, checkpoint, files_per_batch=10)
    check_final(spark, output)


def test_customer_snapshots_every_other_batch_give_the_same_result(spark, scratch):
    landing, output, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    for i in range(len(FILES)):
        land(spark, landing, i)
    query = start_web_ingest(spark, landing, output, checkpoint, files_per_batch=1, snapshot_every=2)
    query.awaitTermination()
    check_final(spark, output)
    snapshots = {r[0] for r in spark.read.parquet(os.path.join(output, "customer_totals")).select("batch_id").collect()}
    assert snapshots == {0, 2}


def test_history_check_without_broadcast_gives_the_same_result(spark, scratch):
    landing, output, checkpoint = (os.path.join(scratch, d) for d in ("in", "out", "cp"))
    for i in range(len(FILES)):
        land(spark, landing, i)
    query = (
        landing_stream(spark, landing, 1)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, output, broadcast_limit=0))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    check_final(spark, output)


def test_results_after_every_batch_equal_the_batch_job(spark, scratch):
    for i in range(len(FILES)):
        ingest_batch(all_lines(spark, FILES[i : i + 1]), i, scratch)
        check_final(spark, scratch, FILES[: i + 1])


def test_batch_that_fails_before_its_commit_is_ignored(spark, scratch, monkeypatch):
    write = web_ingest._write

    def fail_at_commit(df, output_dir, table, *rest, **options):
        if table == "commits":
            raise RuntimeError("simulated failure before the commit")
        write(df, output_dir, table, *rest, **options)

    ingest_batch(all_lines(spark, FILES[:1]), 0, scratch)
    monkeypatch.setattr(web_ingest, "_write", fail_at_commit)
    with pytest.raises(RuntimeError):
        ingest_batch(all_lines(spark, FILES[1:]), 1, scratch)
    check_final(spark, scratch, FILES[:1])
    monkeypatch.undo()
    ingest_batch(all_lines(spark, FILES[1:]), 1, scratch)
    check_final(spark, scratch)


def parquet_files(folder):
    return [os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")]


def test_a_small_batch_writes_one_file_of_orders(spark, scratch):
    landing, output = os.path.join(scratch, "landing"), os.path.join(scratch, "output")
    for i in range(len(FILES)):
        land(spark, landing, i)
    run(spark, landing, output, os.path.join(scratch, "checkpoint"), files_per_batch=len(FILES))
    assert len(parquet_files(os.path.join(output, "orders"))) == 1
    check_final(spark, output)


def test_a_batch_opens_only_what_it_touches(spark, scratch):
    """Damage all that later batches need not read; they must still work."""
    files = [("a.csv", FILES[0][1], [FILES[0][2][0].replace("1,", f"{i},", 1) for i in (5, 1005)]), FILES[1]]
    ingest_batch(all_lines(spark, files[:1]), 0, scratch, block_ids=1000)
    damaged = parquet_files(os.path.join(scratch, "orders"))
    damaged += [f for f in parquet_files(os.path.join(scratch, "order_ids")) if "block=1" in f]
    ingest_batch(all_lines(spark, [("b.csv", files[1][1], files[1][2][:1])]), 1, scratch, block_ids=1000)
    damaged += parquet_files(os.path.join(scratch, "commits", "batch_id=0"))
    contents = {}
    for path in damaged:
        with open(path, "rb+") as file:
            contents[path] = file.read()
            file.seek(0)
            file.write(b"\0" * len(contents[path]))
    resent = [("c.csv", files[1][1], [files[0][2][0], files[1][2][1]])]
    for path in [os.path.join(os.path.dirname(p), f".{os.path.basename(p)}.crc") for p in damaged]:
        if os.path.exists(path):
            os.remove(path)
    ingest_batch(all_lines(spark, resent), 2, scratch, block_ids=1000)
    for path, content in contents.items():
        with open(path, "wb") as file:
            file.write(content)
    assert sorted(r.order_id for r in read_orders(spark, scratch).collect()) == [2, 4, 5, 1005]


def test_index_segments_are_merged(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "FANOUT", 2)
    for i in range(len(FILES)):
        ingest_batch(all_lines(spark, FILES[i : i + 1]), i, scratch, block_ids=3)
        check_final(spark, scratch, FILES[: i + 1])
    segments = batches.last_state(spark, scratch)["order_ids"]
    assert [s["level"] for s in segments] == [2] and segments[0]["blocks"] == [-1, 0, 1, 2]


def test_a_commit_starts_no_python_worker(spark):
    from retailscope.streaming.batches import commit_record

    record = commit_record(spark, 3, "a", {"orders": ["x"]})
    assert "ExistingRDD" not in record._jdf.queryExecution().executedPlan().toString()
    assert record.schema.simpleString() == "struct<batch:bigint,state:string>"
    assert json.loads(record.first()["state"]) == {"orders": ["x"], "batch": 3, "attempt": "a"}
