"""Reference SQL (DuckDB) for the mall invoice queries.

Each constant is one complete statement over the view ``mall_invoices``,
written from the job's rules rather than from the Spark code, so that tests
can compare the two.  ``current_date`` stands for the default as-of date.
"""

from __future__ import annotations

from retailscope.plans import sql_parts as Q

_TEN = (
    "invoice_no, customer_id, gender, age, category, quantity, price, "
    "payment_method, invoice_date, shopping_mall"
)

TYPED_MALL = f"""
typed AS (
  SELECT invoice_no, customer_id, gender,
         {Q.int_text('age', spaces=True)} AS age,
         category,
         {Q.int_text('quantity', spaces=True)} AS quantity,
         {Q.dec_text('price')} AS price,
         payment_method,
         {Q.day_first('invoice_date')} AS invoice_date,
         shopping_mall
  FROM mall_invoices)"""

_GENDER = "upper(trim(gender, ' '))"

CLEAN_MALL = f"""
{TYPED_MALL},
complete AS (
  SELECT * FROM typed
  WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND quantity IS NOT NULL
    AND price IS NOT NULL AND invoice_date IS NOT NULL),
single AS (
  SELECT * FROM complete
  WHERE invoice_no NOT IN (SELECT invoice_no FROM complete GROUP BY invoice_no HAVING count(*) > 1)),
aged AS (SELECT * FROM single WHERE NOT coalesce(age < 0 OR age > 100, false)),
positive AS (SELECT * FROM aged WHERE NOT coalesce(price < 0 OR quantity < 0, false)),
gendered AS (
  SELECT * REPLACE (CASE WHEN {_GENDER} IN ('M', 'MALE') THEN 'MALE'
                         WHEN {_GENDER} IN ('F', 'FEMALE') THEN 'FEMALE'
                         ELSE {_GENDER} END AS gender)
  FROM positive),
dated AS (SELECT * FROM gendered WHERE NOT coalesce(invoice_date > current_date, false)),
cut AS (SELECT * FROM dated WHERE NOT coalesce(price > {Q.threshold('price', 'dated')}, false)),
clean AS (SELECT {_TEN}, (price * quantity)::DECIMAL(10,2) AS total_amount FROM cut)"""

clean_mall_invoices_sql = f"WITH {CLEAN_MALL} SELECT * FROM clean"

mall_missing_required_sql = f"""WITH {TYPED_MALL}
SELECT * FROM typed
WHERE invoice_no IS NULL OR customer_id IS NULL OR quantity IS NULL OR price IS NULL
   OR invoice_date IS NULL"""

mall_duplicate_invoices_sql = f"""WITH {TYPED_MALL}
SELECT invoice_no, count(*)::BIGINT AS count FROM typed GROUP BY invoice_no HAVING count(*) > 1"""

mall_age_out_of_range_sql = f"WITH {TYPED_MALL} SELECT * FROM typed WHERE age < 0 OR age > 100"

mall_negative_values_sql = f"WITH {TYPED_MALL} SELECT * FROM typed WHERE price < 0 OR quantity < 0"

mall_gender_values_sql = f"WITH {TYPED_MALL} SELECT DISTINCT gender FROM typed"

mall_padded_gender_sql = f"""WITH {TYPED_MALL}
SELECT * FROM typed WHERE gender LIKE ' %' OR gender LIKE '% '"""

mall_future_invoices_sql = f"WITH {TYPED_MALL} SELECT * FROM typed WHERE invoice_date > current_date"

mall_price_outliers_sql = f"""WITH {TYPED_MALL}
SELECT * FROM typed WHERE price > {Q.threshold('price', 'typed')}"""

mall_revenue_by_mall_sql = f"""WITH {CLEAN_MALL}
SELECT shopping_mall, count(*)::BIGINT AS invoices, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(20,2) AS revenue
FROM clean GROUP BY shopping_mall"""

mall_revenue_by_category_sql = f"""WITH {CLEAN_MALL}
SELECT category, count(*)::BIGINT AS invoices, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DECIMAL(20,2) AS revenue
FROM clean GROUP BY category"""

mall_payment_method_share_sql = f"""WITH {CLEAN_MALL},
counts AS (SELECT payment_method, count(*)::BIGINT AS invoices FROM clean GROUP BY payment_method)
SELECT payment_method, invoices,
       {Q.percent('invoices', '(SELECT sum(invoices) FROM counts)::HUGEINT')} AS percentage
FROM counts"""

mall_monthly_revenue_sql = f"""WITH {CLEAN_MALL}
SELECT year(invoice_date)::INTEGER AS year, month(invoice_date)::INTEGER AS month,
       count(*)::BIGINT AS invoices, sum(total_amount)::DECIMAL(20,2) AS revenue
FROM clean GROUP BY 1, 2 ORDER BY 1, 2"""

mall_repeat_customers_sql = f"""WITH {CLEAN_MALL}
SELECT customer_id, count(*)::BIGINT AS invoices, sum(total_amount)::DECIMAL(20,2) AS revenue
FROM clean GROUP BY customer_id HAVING count(*) > 1"""

mall_cleaning_summary_sql = f"""WITH {CLEAN_MALL},
sizes AS (
  SELECT 1 AS step_no, 'missing_required' AS step, (SELECT count(*) FROM typed) AS rows_in,
         (SELECT count(*) FROM complete) AS rows_out
  UNION ALL SELECT 2, 'repeated_invoice', (SELECT count(*) FROM complete), (SELECT count(*) FROM single)
  UNION ALL SELECT 3, 'age_out_of_range', (SELECT count(*) FROM single), (SELECT count(*) FROM aged)
  UNION ALL SELECT 4, 'negative_value', (SELECT count(*) FROM aged), (SELECT count(*) FROM positive)
  UNION ALL SELECT 5, 'future_date', (SELECT count(*) FROM gendered), (SELECT count(*) FROM dated)
  UNION ALL SELECT 6, 'price_outlier', (SELECT count(*) FROM dated), (SELECT count(*) FROM cut))
SELECT step_no::INTEGER AS step_no, step, rows_in::BIGINT AS rows_in,
       (rows_in - rows_out)::BIGINT AS rows_removed, rows_out::BIGINT AS rows_out
FROM sizes ORDER BY step_no"""

_RAW = [
    "invoice_no",
    "customer_id",
    "gender",
    "age",
    "category",
    "quantity",
    "price",
    "payment_method",
    "invoice_date",
    "shopping_mall",
]
_CHECKS = {
    "age": Q.int_text("age", spaces=True),
    "quantity": Q.int_text("quantity", spaces=True),
    "price": Q.dec_text("price"),
    "invoice_date": Q.day_first("invoice_date"),
}

validate_mall_raw_sql = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NOT NULL AND length({c}) > 50)::BIGINT AS over_length,
       {f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({_CHECKS[c]}) IS NULL)" if c in _CHECKS else "0"}::BIGINT AS unparseable
FROM mall_invoices"""
    for c in _RAW
)

mall_customer_retention_sql = f"""WITH {CLEAN_MALL},
cohorts AS (
  SELECT customer_id, date_trunc('month', min(invoice_date))::DATE AS cohort_month
  FROM clean GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_customers FROM cohorts GROUP BY cohort_month),
active AS (
  SELECT cohort_month, datediff('month', cohort_month, invoice_date)::INTEGER AS months_since,
         count(DISTINCT customer_id)::BIGINT AS customers
  FROM clean JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, customers, cohort_customers,
       {Q.percent('customers', 'cohort_customers')} AS retention_percent
FROM active JOIN sizes USING (cohort_month)"""

mall_customer_scores_sql = f"""WITH {CLEAN_MALL},
customers AS (
  SELECT customer_id, max(invoice_date) AS last_invoice_date, count(*)::BIGINT AS invoices,
         sum(total_amount)::DECIMAL(20,2) AS revenue
  FROM clean GROUP BY customer_id)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_invoice_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM customers"""
