"""Load the three raw inputs without stopping at bad records.

``load_all`` sorts the records of every input into a typed table and a table
of rejected records, below one folder, and accounts for every source file.
The typed tables can be cleaned as usual:

    accounts = load_all(spark, "/data/retail", "/data/loaded")
    clean_store(read_accepted(spark, "/data/loaded/store", STORE))
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators.quarantine import file_accounts, type_or_reject, write_sorted_out
from retailscope.plans import mall, store, web
from retailscope.schemas import MALL, STORE, WEB
from retailscope.session import work_dir
from retailscope.sources.web_lines import web_records


def _as_json(names: list[str]):
    """The raw values of a record by column, NULLs included."""
    return F.to_json(F.struct(*names), {"ignoreNullFields": "false"})


def sort_out_mall(raw: DataFrame) -> DataFrame:
    """Mall invoices, accepted or rejected with reasons."""
    return type_or_reject(raw, MALL, mall.PARSERS, _as_json(MALL.names))


def sort_out_store(raw: DataFrame) -> DataFrame:
    """Store order lines, accepted or rejected with reasons."""
    return type_or_reject(raw, STORE, store.PARSERS, _as_json(STORE.names))


def sort_out_web(lines: DataFrame) -> DataFrame:
    """Web order records, accepted or rejected with reasons."""
    records = web_records(lines, keep_line=True)
    return type_or_reject(records, WEB, web.PARSERS, F.col("line"), well_formed=F.col("well_formed"))


def load_all(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load ``mall``, ``store`` and ``web`` into new folders of these names
    below ``out_dir``.  Returns the accounts of every source file."""
    lines = web.raw_web_lines(spark, data_dir)
    inputs = {
        "mall": (sort_out_mall(mall.raw_mall(spark, data_dir)), None),
        "store": (sort_out_store(store.raw_store(spark, data_dir)), None),
        "web": (sort_out_web(lines), lines.where("line_no = 1")),
    }
    accounts = None
    for source, (sorted_out, headers) in inputs.items():
        written = write_sorted_out(sorted_out, os.path.join(out_dir, source))
        part = file_accounts(written, headers).select(F.lit(source).alias("source"), "*")
        accounts = part if accounts is None else accounts.unionByName(part)
    return accounts


def retail_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three inputs into a new work folder; how many records of each
    source file were accepted and rejected, and why."""
    return load_all(spark, data_dir, work_dir(spark, "loaded"))
