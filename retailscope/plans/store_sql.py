"""Reference SQL (DuckDB) for the store order line queries.

Each constant is one complete statement over the view
``store_order_lines``, written from the job's rules rather than from the
Spark code, so that tests can compare the two.
"""

from __future__ import annotations

from retailscope.plans import sql_parts as Q

_COLUMNS = (
    "row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, "
    "segment, country, city, state, postal_code, region, product_id, category, "
    "sub_category, product_name, sales, quantity, discount, profit"
)
STORE_COLUMNS = _COLUMNS.split(", ")
_LABELS = (
    "ship_mode",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "region",
    "category",
    "sub_category",
)

TYPED_STORE = f"""
typed_lines AS (
  SELECT {Q.int_text('row_id')} AS row_id, order_id,
         {Q.month_first_or_serial('order_date')} AS order_date,
         {Q.month_first_or_serial('ship_date')} AS ship_date,
         ship_mode, customer_id, customer_name, segment, country, city, state,
         postal_code, region, product_id, category, sub_category, product_name,
         {Q.dec_text('sales')} AS sales,
         {Q.int_text('quantity')} AS quantity,
         {Q.dec_text('discount')} AS discount,
         {Q.dec_text('profit')} AS profit,
         source_file, source_line
  FROM store_order_lines),
typed AS (SELECT {_COLUMNS} FROM typed_lines)"""

_PRODUCT_NAME = "trim(regexp_replace(product_name, '[^A-Za-z0-9 ]', ' ', 'g'), ' ')"


def _standard(column: str) -> str:
    if column in _LABELS:
        return f"{Q.title(Q.collapse(column))} AS {column}"
    if column == "product_name":
        return f"{Q.title(_PRODUCT_NAME)} AS product_name"
    return column


_STANDARD = ", ".join(_standard(c.strip()) for c in _COLUMNS.split(","))

CLEAN_STORE = f"""
{TYPED_STORE},
kept AS (
  SELECT * FROM typed_lines
  WHERE NOT coalesce(sales > {Q.threshold('sales', 'typed_lines')}, false)),
shipped AS (SELECT * FROM kept WHERE NOT coalesce(ship_date < order_date, false)),
first_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY source_file, source_line) AS rn
    FROM shipped)
  WHERE rn = 1),
clean AS (SELECT {_STANDARD} FROM first_lines)"""

clean_store_lines_sql = f"WITH {CLEAN_STORE} SELECT * FROM clean"

store_cleaning_summary_sql = f"""WITH {CLEAN_STORE},
sizes AS (
  SELECT 1 AS step_no, 'sales_outlier' AS step, (SELECT count(*) FROM typed_lines) AS rows_in,
         (SELECT count(*) FROM kept) AS rows_out
  UNION ALL SELECT 2, 'shipped_before_ordered', (SELECT count(*) FROM kept), (SELECT count(*) FROM shipped)
  UNION ALL SELECT 3, 'repeated_order', (SELECT count(*) FROM shipped), (SELECT count(*) FROM first_lines))
SELECT step_no::INTEGER AS step_no, step, rows_in::BIGINT AS rows_in,
       (rows_in - rows_out)::BIGINT AS rows_removed, rows_out::BIGINT AS rows_out
FROM sizes ORDER BY step_no"""

store_missing_required_sql = f"""WITH {TYPED_STORE}
SELECT * FROM typed
WHERE order_id IS NULL OR order_date IS NULL OR ship_date IS NULL OR customer_id IS NULL
   OR postal_code IS NULL OR product_id IS NULL"""

store_duplicate_row_ids_sql = f"""WITH {TYPED_STORE}
SELECT row_id, count(*)::BIGINT AS count FROM typed GROUP BY row_id HAVING count(*) > 1"""

store_duplicate_order_ids_sql = f"""WITH {TYPED_STORE}
SELECT order_id, count(*)::BIGINT AS count FROM typed GROUP BY order_id HAVING count(*) > 1"""

store_future_dates_sql = f"""WITH {TYPED_STORE}
SELECT * FROM typed WHERE order_date > current_date OR ship_date > current_date"""

store_negative_measures_sql = f"""WITH {TYPED_STORE}
SELECT * FROM typed WHERE sales < 0 OR quantity < 0 OR discount < 0"""

store_sales_outliers_sql = f"""WITH {TYPED_STORE}
SELECT * FROM typed WHERE sales > {Q.threshold('sales', 'typed')}"""

store_profit_outliers_sql = f"""WITH {TYPED_STORE}
SELECT * FROM typed WHERE profit > {Q.threshold('profit', 'typed')}"""


def _averages(key: str, measures: list[str]) -> str:
    cols = ", ".join(f"{Q.mean2(m)} AS average_{m}" for m in measures)
    return f"WITH {CLEAN_STORE} SELECT {key}, {cols} FROM clean GROUP BY {key}"


store_region_averages_sql = _averages("region", ["sales", "profit", "quantity", "discount"])
store_category_averages_sql = _averages("category", ["sales", "profit"])
store_ship_mode_averages_sql = _averages("ship_mode", ["sales", "profit"])

store_yearly_performance_sql = f"""WITH {CLEAN_STORE}
SELECT year(order_date)::INTEGER AS year, sum(sales)::DECIMAL(20,2) AS total_sales,
       sum(profit)::DECIMAL(20,2) AS total_profit
FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST"""

store_monthly_profit_sql = f"""WITH {CLEAN_STORE}
SELECT month(order_date)::INTEGER AS month, sum(profit)::DECIMAL(20,2) AS total_profit
FROM clean GROUP BY 1 ORDER BY 1 NULLS LAST"""

store_region_profit_margin_sql = f"""WITH {CLEAN_STORE},
g AS (SELECT region, sum(sales)::DECIMAL(20,2) AS total_sales,
             sum(profit)::DECIMAL(20,2) AS total_profit,
             {Q.cents('sales')} AS s, {Q.cents('profit')} AS p
      FROM clean GROUP BY region)
SELECT region, total_sales, total_profit,
       CASE WHEN s IS NOT NULL AND p IS NOT NULL THEN {Q.margin('p', 's')} END AS profit_margin_percent
FROM g ORDER BY profit_margin_percent DESC NULLS FIRST, region NULLS LAST"""

store_discount_impact_sql = f"""WITH {CLEAN_STORE}
SELECT CASE WHEN discount > 0.2 THEN 'High Discount' ELSE 'Low Discount' END AS discount_category,
       sum(sales)::DECIMAL(20,2) AS total_sales, sum(profit)::DECIMAL(20,2) AS total_profit
FROM clean GROUP BY 1"""

store_segment_performance_sql = f"""WITH {CLEAN_STORE}
SELECT segment, sum(sales)::DECIMAL(20,2) AS total_sales, sum(profit)::DECIMAL(20,2) AS total_profit
FROM clean GROUP BY segment ORDER BY total_profit DESC NULLS FIRST, segment NULLS LAST"""

store_country_performance_sql = f"""WITH {CLEAN_STORE}
SELECT country, sum(sales)::DECIMAL(20,2) AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       sum(profit)::DECIMAL(20,2) AS total_profit
FROM clean GROUP BY country"""


def _performance(key: str) -> str:
    return f"""WITH {CLEAN_STORE}
SELECT {key}, sum(sales)::DECIMAL(20,2) AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       sum(profit)::DECIMAL(20,2) AS total_profit
FROM clean GROUP BY {key} ORDER BY total_profit DESC NULLS FIRST, {key} NULLS LAST"""


store_state_performance_sql = _performance("state")
store_city_performance_sql = _performance("city")
store_category_performance_sql = _performance("category")
store_sub_category_performance_sql = _performance("sub_category")

store_overall_kpis_sql = f"""WITH {CLEAN_STORE}
SELECT sum(sales)::DECIMAL(20,2) AS total_sales, sum(profit)::DECIMAL(20,2) AS total_profit,
       count(order_id)::BIGINT AS total_order, count(DISTINCT customer_name)::BIGINT AS total_customers
FROM clean"""

store_totals_sql = f"""WITH {CLEAN_STORE}
SELECT sum(sales)::DECIMAL(20,2) AS total_sales, sum(profit)::DECIMAL(20,2) AS total_profit FROM clean"""

_MEASURES = ["sales", "profit", "quantity", "discount"]

store_medians_sql = f"WITH {CLEAN_STORE} SELECT " + ", ".join(
    f"{Q.median(m)} AS median_{m}" for m in _MEASURES
) + " FROM clean"

store_stddevs_sql = f"WITH {CLEAN_STORE} SELECT " + ", ".join(
    f"{Q.stddev2(m)} AS stddev_{m}" for m in _MEASURES
) + " FROM clean"

store_mean_median_gap_sql = f"WITH {CLEAN_STORE} SELECT " + ", ".join(
    f"{Q.gap2(m)} AS diff_{m}_mean_median" for m in _MEASURES
) + " FROM clean"

_STATS = [
    ("Mean", Q.mean2),
    ("Median", Q.median),
    ("Standard Deviation", Q.stddev2),
    ("Minimum", lambda m: f"min({m})::DECIMAL(20,2)"),
    ("25th Percentile (Q1)", lambda m: Q.quartile(m, 0.25)),
    ("75th Percentile (Q3)", lambda m: Q.quartile(m, 0.75)),
    ("Maximum", lambda m: f"max({m})::DECIMAL(20,2)"),
]

store_describe_measures_sql = f"WITH {CLEAN_STORE} " + "\nUNION ALL\n".join(
    f"SELECT '{label}' AS statistic, "
    + ", ".join(f"({fn(m)})::DECIMAL(20,2) AS {m}" for m in _MEASURES)
    + " FROM clean"
    for label, fn in _STATS
)

store_sales_value_frequency_sql = f"""WITH {CLEAN_STORE}
SELECT sales, count(*)::BIGINT AS frequency FROM clean GROUP BY sales"""


def _share(key: str) -> str:
    return f"""WITH {CLEAN_STORE},
counts AS (SELECT {key}, count(*)::BIGINT AS count FROM clean GROUP BY {key})
SELECT {key}, count, {Q.percent('count', '(SELECT sum(count) FROM counts)::HUGEINT')} AS percentage
FROM counts ORDER BY count DESC, {key} NULLS LAST"""


store_category_share_sql = _share("category")
store_segment_share_sql = _share("segment")
store_region_share_sql = _share("region")
store_ship_mode_share_sql = _share("ship_mode")

_PRODUCTS = f"""WITH {CLEAN_STORE},
products AS (SELECT category, sub_category, product_name, sum(profit)::DECIMAL(20,2) AS total_profit
             FROM clean GROUP BY ALL)"""

store_top_products_sql = f"""{_PRODUCTS}
SELECT * FROM products
ORDER BY total_profit DESC NULLS FIRST, category NULLS LAST, sub_category NULLS LAST,
         product_name NULLS LAST LIMIT 5"""

store_bottom_products_sql = f"""{_PRODUCTS}
SELECT * FROM products
ORDER BY total_profit ASC NULLS LAST, category NULLS LAST, sub_category NULLS LAST,
         product_name NULLS LAST LIMIT 5"""

_RAW_TYPES = {
    "row_id": Q.int_text("row_id"),
    "quantity": Q.int_text("quantity"),
    "sales": Q.dec_text("sales"),
    "discount": Q.dec_text("discount"),
    "profit": Q.dec_text("profit"),
    "order_date": Q.month_first_or_serial("order_date"),
    "ship_date": Q.month_first_or_serial("ship_date"),
}

validate_store_raw_sql = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NOT NULL AND length({c}) > {200 if c == 'product_name' else 25})::BIGINT AS over_length,
       {f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_RAW_TYPES[c]}) IS NULL)" if c in _RAW_TYPES else "0"}::BIGINT AS unparseable
FROM store_order_lines"""
    for c in STORE_COLUMNS
)

store_bought_together_sql = f"""WITH {TYPED_STORE},
baskets AS (
  SELECT DISTINCT order_id, product_id FROM typed
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
products AS (SELECT product_id, count(*)::BIGINT AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders_with_both
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2)
SELECT product_a, product_b, orders_with_both, a.orders AS orders_with_a, b.orders AS orders_with_b,
       orders_with_both * (SELECT count(DISTINCT order_id) FROM baskets)::DOUBLE
         / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b"""
