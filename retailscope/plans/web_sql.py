"""Reference SQL (DuckDB) for the web order queries.

Each constant is one complete statement over the view ``web_order_lines``,
written from the job's rules rather than from the Spark code, so that tests
can compare the two.  Records are split with the same field grammar the job
uses: quoted fields with doubled quotes inside, or runs without commas and
quotes.
"""

from __future__ import annotations

from retailscope.plans import sql_parts as Q

_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'
FIELD_NAMES = [
    "order_id",
    "order_date",
    "product_name",
    "category",
    "region",
    "quantity",
    "sales",
    "profit",
    "country",
    "customer_name",
    "state",
    "sub_category",
    "discount",
    "segment",
]
_HEADER = [
    "Order_id",
    "Order_Date",
    "Product_Name",
    "Category",
    "Region",
    "Quantity",
    "Sales",
    "Profit",
    "Country",
    "Customer_Name",
    "State",
    "sub_category",
    "discount",
    "segment",
]
_LABELS = {
    "product_name",
    "category",
    "region",
    "country",
    "customer_name",
    "state",
    "sub_category",
    "segment",
}
FIELD_TYPES = {
    "order_id": lambda e: Q.int_text(e, signed=False),
    "quantity": lambda e: Q.int_text(e, signed=False),
    "sales": Q.dec_text,
    "profit": Q.dec_text,
    "discount": Q.dec_text,
    "order_date": Q.day_first,
}


def _value(raw: str) -> str:
    return (
        f"CASE WHEN {raw} LIKE '\"%' THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') "
        f"WHEN {raw} = '' THEN NULL ELSE {raw} END"
    )


RECORDS = f"""
records AS (
  SELECT landed_at, source_file, line_no,
         regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*') AS full_match,
         regexp_extract_all(',' || line, ',({_FIELD})', 1) AS raw_fields
  FROM web_order_lines WHERE line_no <> 1),
fields AS (
  SELECT landed_at, source_file, line_no,
         coalesce(full_match AND len(raw_fields) = 14, false) AS well_formed,
         {", ".join(f"CASE WHEN full_match AND len(raw_fields) = 14 THEN {_value(f'raw_fields[{i + 1}]')} END AS {n}" for i, n in enumerate(FIELD_NAMES))}
  FROM records)"""

TYPED_WEB = f"""{RECORDS},
typed_records AS (
  SELECT {", ".join(f"{FIELD_TYPES[n](n)} AS {n}" if n in FIELD_TYPES else n for n in FIELD_NAMES)},
         landed_at, source_file, line_no
  FROM fields),
typed AS (SELECT {", ".join(FIELD_NAMES)} FROM typed_records)"""

CLEAN_WEB = f"""{TYPED_WEB},
first_records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, source_file, line_no) AS rn
    FROM typed_records)
  WHERE rn = 1),
clean AS (
  SELECT {", ".join(f"{Q.title(Q.collapse(n))} AS {n}" if n in _LABELS else n for n in FIELD_NAMES)}
  FROM first_records)"""

clean_web_orders_sql = f"WITH {CLEAN_WEB} SELECT * FROM clean"

web_missing_required_sql = f"""WITH {TYPED_WEB}
SELECT * FROM typed
WHERE order_id IS NULL OR order_date IS NULL OR category IS NULL OR region IS NULL
   OR sales IS NULL OR profit IS NULL OR product_name IS NULL"""

web_duplicate_order_ids_sql = f"""WITH {TYPED_WEB}
SELECT order_id, count(*)::BIGINT AS count FROM typed GROUP BY order_id HAVING count(*) > 1"""

validate_web_csv_sql = f"""WITH {RECORDS}
SELECT '_record' AS column_name, 0::BIGINT AS over_length,
       count(*) FILTER (WHERE NOT well_formed)::BIGINT AS unparseable
FROM fields
""" + "".join(
    f"""UNION ALL
SELECT '{h}', count(*) FILTER (WHERE well_formed AND {n} IS NOT NULL AND length({n}) > 50)::BIGINT,
       {f"count(*) FILTER (WHERE well_formed AND {n} IS NOT NULL AND ({FIELD_TYPES[n](n)}) IS NULL)" if n in FIELD_TYPES else "0"}::BIGINT
FROM fields
"""
    for n, h in zip(FIELD_NAMES, _HEADER)
)

web_total_sales_sql = f"WITH {CLEAN_WEB} SELECT sum(sales)::DECIMAL(20,2) AS total_sales FROM clean"

web_total_profit_sql = f"WITH {CLEAN_WEB} SELECT sum(profit)::DECIMAL(20,2) AS total_profit FROM clean"

web_profit_margin_sql = f"""WITH {CLEAN_WEB},
s AS (SELECT {Q.cents('sales')} AS s, {Q.cents('profit')} AS p FROM clean)
SELECT CASE WHEN s IS NOT NULL AND p IS NOT NULL THEN {Q.margin('p', 's')} END AS profit_margin_percent
FROM s"""

web_avg_order_value_sql = f"WITH {CLEAN_WEB} SELECT {Q.mean2('sales')} AS avg_order_value FROM clean"

web_total_orders_sql = f"WITH {CLEAN_WEB} SELECT count(order_id)::BIGINT AS total_orders FROM clean"

web_repeat_customers_sql = f"""WITH {CLEAN_WEB}
SELECT customer_name, count(*)::BIGINT AS order_count FROM clean
GROUP BY customer_name HAVING count(*) > 1"""

web_high_spender_count_sql = f"""WITH {CLEAN_WEB},
t AS (SELECT customer_name, sum(sales) AS total FROM clean GROUP BY customer_name)
SELECT count(*) FILTER (WHERE total > 2600)::BIGINT AS customers_more_than_2600 FROM t"""


def _top(key: str, measure: str, name: str, cast: str) -> str:
    return f"""WITH {CLEAN_WEB}
SELECT {key}, sum({measure})::{cast} AS {name} FROM clean GROUP BY {key}
ORDER BY {name} DESC NULLS FIRST, {key} NULLS LAST LIMIT 1"""


web_top_region_by_sales_sql = _top("region", "sales", "total_sales", "DECIMAL(20,2)")
web_top_category_by_quantity_sql = _top("category", "quantity", "total_quantity", "BIGINT")
web_top_category_by_profit_sql = _top("category", "profit", "total_profit", "DECIMAL(20,2)")

web_monthly_sales_ranked_sql = f"""WITH {CLEAN_WEB}
SELECT month(order_date)::INTEGER AS month, sum(sales)::DECIMAL(20,2) AS total_sales
FROM clean GROUP BY 1 ORDER BY total_sales DESC NULLS FIRST, month NULLS LAST"""

_TIER = (
    "CASE WHEN total <= 70000 THEN 'LOW' WHEN total BETWEEN 70001 AND 100000 THEN 'MEDIUM' "
    "ELSE 'HIGH' END"
)

TIERS = f"""{CLEAN_WEB},
totals AS (SELECT customer_name, sum(sales) AS total FROM clean GROUP BY customer_name),
tiers AS (SELECT customer_name, total,
                 CASE WHEN customer_name IS NOT NULL THEN {_TIER} END AS spending_category
          FROM totals)"""

web_order_spending_tiers_sql = f"""WITH {TIERS}
SELECT clean.*, tiers.spending_category
FROM clean LEFT JOIN tiers ON clean.customer_name = tiers.customer_name"""

web_spending_tier_share_sql = f"""WITH {TIERS},
tiered AS (
  SELECT clean.customer_name, tiers.spending_category
  FROM clean LEFT JOIN tiers ON clean.customer_name = tiers.customer_name),
counts AS (SELECT spending_category, count(DISTINCT customer_name) AS n FROM tiered GROUP BY 1)
SELECT spending_category, n::BIGINT AS total_customers,
       {Q.percent('n', '(SELECT count(DISTINCT customer_name) FROM clean)::HUGEINT')} AS percentage
FROM counts"""
