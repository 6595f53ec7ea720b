"""Reference SQL (DuckDB) of the reports that compare all three channels."""

from __future__ import annotations

from retailscope.plans import sql_parts as Q
from retailscope.plans.mall_sql import CLEAN_MALL
from retailscope.plans.store_sql import CLEAN_STORE
from retailscope.plans.web_sql import CLEAN_WEB

retail_monthly_sales_sql = f"""WITH orders AS (
  SELECT 'mall' AS channel, invoice_date AS day, total_amount AS amount
  FROM (WITH {CLEAN_MALL} SELECT * FROM clean)
  UNION ALL
  SELECT 'store', order_date, sales FROM (WITH {CLEAN_STORE} SELECT * FROM clean)
  UNION ALL
  SELECT 'web', order_date, sales FROM (WITH {CLEAN_WEB} SELECT * FROM clean)),
months AS (
  SELECT channel, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
         count(*)::BIGINT AS orders, sum(amount)::DECIMAL(20,2) AS sales
  FROM orders GROUP BY 1, 2, 3)
SELECT m.channel, m.year, m.month, m.orders, m.sales, p.sales AS prior_year_sales,
       CASE WHEN p.sales <> 0 THEN
         {Q.div_round2('((m.sales - p.sales) * 10000)::HUGEINT', '(p.sales * 100)::HUGEINT')} END AS change_percent
FROM months m
LEFT JOIN months p ON p.channel = m.channel AND p.month = m.month AND p.year = m.year - 1"""
