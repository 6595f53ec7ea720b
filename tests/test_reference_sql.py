"""Every query against its reference SQL, run by DuckDB on the same tables.

The reference statements are written from the jobs' rules, independently of
the Spark code.  Results are compared as multisets of rows with the same
column names; reports that promise an order are compared in order too.
"""

from __future__ import annotations

import collections
import os

import duckdb
import pytest

from retailscope.plans import cube, cube_sql, loading, loading_sql, mall, mall_sql, retail, retail_sql, store, store_sql, web, web_sql

TABLES = ("mall_invoices", "store_order_lines", "web_order_lines")
PAIRS = [
    (name[: -len("_sql")], plan, sql_module)
    for plan, sql_module in ((cube, cube_sql), (loading, loading_sql), (mall, mall_sql), (retail, retail_sql), (store, store_sql), (web, web_sql))
    for name in sorted(vars(sql_module))
    if name.endswith("_sql")
]
ORDERED = {
    "mall_cleaning_summary",
    "store_cleaning_summary",
    "store_yearly_performance",
    "store_monthly_profit",
    "store_region_profit_margin",
    "store_segment_performance",
    "store_state_performance",
    "store_city_performance",
    "store_category_performance",
    "store_sub_category_performance",
    "store_category_share",
    "store_segment_share",
    "store_region_share",
    "store_ship_mode_share",
    "store_top_products",
    "store_bottom_products",
    "web_monthly_sales_ranked",
    "mall_monthly_revenue",
}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module")
def connections(small_dir, odd_dir):
    return {"small": duck(small_dir), "odd": duck(odd_dir)}


def sort_key(row):
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name, plan, sql_module", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_reference_sql(spark, connections, small_dir, odd_dir, data, name, plan, sql_module):
    data_dir = {"small": small_dir, "odd": odd_dir}[data]
    result = getattr(plan, name)(spark, data_dir)
    got = [tuple(r) for r in result.collect()]
    cursor = connections[data].execute(getattr(sql_module, f"{name}_sql"))
    expected = [tuple(r) for r in cursor.fetchall()]
    assert result.columns == [c[0] for c in cursor.description]
    if name in ORDERED:
        assert got == expected
    else:
        missing = collections.Counter(expected) - collections.Counter(got)
        extra = collections.Counter(got) - collections.Counter(expected)
        assert not missing and not extra, (list(missing)[:3], list(extra)[:3])
        assert sorted(got, key=sort_key) == sorted(expected, key=sort_key)
