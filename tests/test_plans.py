"""Physical plans: no Python in the hot path, one read of the input for the
seven-row description, every row typed, column pruning reaching the scan."""

from __future__ import annotations

import pytest

from retailscope.plans import mall, store, web


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    mall.clean_mall_invoices,
    mall.mall_cleaning_summary,
    store.clean_store_lines,
    store.store_describe_measures,
    store.store_region_profit_margin,
    web.clean_web_orders,
    web.web_order_spending_tiers,
    web.validate_web_csv,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_evaluation(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_exact_statistics_never_merge_all_values_in_one_task(spark, small_dir):
    for query in (store.store_describe_measures, store.store_medians, store.store_mean_median_gap):
        plan = plan_of(query(spark, small_dir)).lower()
        assert "percentile(" not in plan


def test_each_web_line_is_split_once(spark, small_dir):
    df = web.web_missing_required(spark, small_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_web_records_are_split_by_compiled_code(spark, small_dir):
    """The JVM only interprets methods of more than 8,000 bytes."""
    df = web.parse_web_lines(web.raw_web_lines(spark, small_dir))
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and max(sizes) <= 8000


def test_no_filter_spares_rows_from_typing(spark, small_dir):
    """A filter in the scan would hide unreadable values of the rows it drops."""
    plan = plan_of(mall.mall_padded_gender(spark, small_dir))
    assert "PushedFilters: []" in plan
    assert plan.index("Filter") < plan.index("Generate inline") < plan.index("FileScan")


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    plan = plan_of(web.web_total_sales(spark, small_dir))
    assert "ReadSchema: struct<source_file:string,line_no:bigint,landed_at:timestamp,line:string>" in plan


def test_small_tables_are_spread_only_on_request(spark, small_dir):
    from retailscope.sources.tables import read_table

    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan(read_table(spark, small_dir, "mall_invoices"))
    assert "RoundRobinPartitioning" in plan(read_table(spark, small_dir, "mall_invoices", min_partitions=7))
