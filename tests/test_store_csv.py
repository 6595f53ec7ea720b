"""Store lines from CSV files: the same cleaned orders as from the table,
and broken or over-length records refused."""

from __future__ import annotations

import collections
import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from retailscope.plans import store

NAMES = store.STORE.names


def line(**values):
    """A raw store line made up for the test."""
    base = dict.fromkeys(NAMES, None) | {"row_id": "1", "order_id": "A", "sales": "1.00", "quantity": "1"}
    return tuple((base | values)[n] for n in NAMES)


@pytest.mark.parametrize("record", [",".join(["1"] * 20), ",".join(["1"] * 22), ",".join(["1"] * 20 + ["x" * 26])])
def test_broken_or_long_record_is_refused(spark, scratch, record):
    path = os.path.join(scratch, "in.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(NAMES) + "\n" + ",".join(["2"] * 21) + "\n" + record + "\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.load_store_csv(spark, path).filter("order_id = '2'").select("order_id").collect()
