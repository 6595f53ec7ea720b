"""Reference SQL (DuckDB) of the store totals at every level: one grouped
statement for each combination of levels."""

from __future__ import annotations

from retailscope.plans.store_sql import CLEAN_STORE

_TIME = {"all": "", "year": "year", "month": "year month"}
_PLACE = {"all": "", "region": "region", "state": "region state", "city": "region state city"}
_PRODUCT = {"all": "", "category": "category", "sub_category": "category sub_category"}
_COLUMNS = {"year": "INTEGER", "month": "INTEGER"} | dict.fromkeys(["region", "state", "city", "category", "sub_category"], "VARCHAR")


def _totals(time: str, place: str, product: str) -> str:
    used = f"{_TIME[time]} {_PLACE[place]} {_PRODUCT[product]}".split()
    columns = ", ".join(c if c in used else f"NULL::{kind} AS {c}" for c, kind in _COLUMNS.items())
    group = f"GROUP BY {', '.join(used)}" if used else "HAVING count(*) > 0"
    return f"""SELECT '{time}' AS time_level, '{place}' AS place_level, '{product}' AS product_level, {columns},
  count(*)::BIGINT AS orders, count(DISTINCT customer_name)::BIGINT AS customers,
  sum(sales)::DECIMAL(20,2) AS total_sales, sum(quantity)::BIGINT AS total_quantity,
  sum(profit)::DECIMAL(20,2) AS total_profit
FROM dated {group}"""


store_sales_cube_sql = f"""WITH {CLEAN_STORE},
dated AS MATERIALIZED (SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month, * FROM clean)
""" + "\nUNION ALL\n".join(_totals(t, p, q) for t in _TIME for p in _PLACE for q in _PRODUCT)
