"""Reference SQL (DuckDB) of the accounts of loaded source files."""

from __future__ import annotations

from retailscope.plans import sql_parts as Q
from retailscope.plans import web_sql as W
from retailscope.plans.store_sql import STORE_COLUMNS

_MALL_TYPES = {
    "age": Q.int_text("age", spaces=True),
    "quantity": Q.int_text("quantity", spaces=True),
    "price": Q.dec_text("price"),
    "invoice_date": Q.day_first("invoice_date"),
}
_MALL_COLUMNS = ["invoice_no", "customer_id", "gender", "category", "payment_method", "shopping_mall", *_MALL_TYPES]
_STORE_TYPES = {
    "row_id": Q.int_text("row_id"),
    "quantity": Q.int_text("quantity"),
    "sales": Q.dec_text("sales"),
    "discount": Q.dec_text("discount"),
    "profit": Q.dec_text("profit"),
    "order_date": Q.month_first_or_serial("order_date"),
    "ship_date": Q.month_first_or_serial("ship_date"),
}


def _flags(columns: list[str], types: dict[str, str], limit: int) -> str:
    """Whether a record has an over-length and an unreadable value."""
    long = " OR ".join(f"coalesce(length({c}) > {200 if (c, limit) == ('product_name', 25) else limit}, false)" for c in columns)
    bad = " OR ".join(f"({c} IS NOT NULL AND ({typed}) IS NULL)" for c, typed in types.items())
    return f"({long}) AS too_long, ({bad}) AS bad"


retail_load_quarantine_sql = f"""WITH {W.RECORDS},
records_of_all AS (
  SELECT 'mall' AS source, source_file, false AS malformed, {_flags(_MALL_COLUMNS, _MALL_TYPES, 50)} FROM mall_invoices
  UNION ALL
  SELECT 'store', source_file, false, {_flags(STORE_COLUMNS, _STORE_TYPES, 25)} FROM store_order_lines
  UNION ALL
  SELECT 'web', source_file, NOT well_formed, {_flags(W.FIELD_NAMES, {n: t(n) for n, t in W.FIELD_TYPES.items()}, 50)} FROM fields),
counted AS (
  SELECT source, source_file, count(*) AS records,
         count(*) FILTER (NOT (r.malformed OR too_long OR bad)) AS accepted,
         count(*) FILTER (r.malformed OR too_long OR bad) AS rejected,
         count(*) FILTER (r.malformed) AS malformed,
         count(*) FILTER (too_long) AS over_length, count(*) FILTER (bad) AS unparseable
  FROM records_of_all r GROUP BY source, source_file)
SELECT * FROM counted
UNION ALL
SELECT DISTINCT 'web', source_file, 0, 0, 0, 0, 0, 0 FROM web_order_lines
WHERE source_file NOT IN (SELECT source_file FROM counted WHERE source = 'web')"""
