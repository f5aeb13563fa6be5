"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs.

A stream's final result equals a batch computation over everything that
arrived, which these statements state directly over the tables.
"""

from churnwise.operators.cleaning_sql import CLEAN_INVOICE_LINES_SQL, CLEAN_LINES_CTE, RAW_LINES_CTE

CLEAN_LINES_UPSERT_SQL = CLEAN_INVOICE_LINES_SQL

STREAMING_DAILY_SALES_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT invoice_date_only AS sales_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT invoice) AS BIGINT) AS invoices, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       coalesce(sum(total_amount) FILTER (WHERE quantity > 0), 0.0) AS gross_sales,
       coalesce(sum(total_amount) FILTER (WHERE quantity < 0), 0.0) AS returns_value
FROM clean WHERE invoice_date_only IS NOT NULL
GROUP BY invoice_date_only"""

STREAMING_DORMANT_CUSTOMERS_SQL = "WITH " + CLEAN_LINES_CTE + """,
l AS (SELECT customer_id, max(invoice_date) FILTER (WHERE quantity > 0) AS last_purchase FROM clean GROUP BY customer_id)
SELECT customer_id, last_purchase,
       CAST(date_diff('second', last_purchase, TIMESTAMP '2011-12-10 00:00:00') // 86400 AS BIGINT) AS days_since,
       (last_purchase IS NULL OR date_diff('second', last_purchase, TIMESTAMP '2011-12-10 00:00:00') // 86400 > 90) AS dormant
FROM l"""

STREAMING_CUSTOMER_ACTIVITY_SQL = "WITH " + RAW_LINES_CTE + """,
k AS (
  SELECT * FROM raw
  WHERE customer_id IS NOT NULL AND quantity IS NOT NULL AND invoice_date IS NOT NULL
    AND stock_code IS NOT NULL
    AND stock_code NOT IN (SELECT stock_code FROM admin_codes WHERE stock_code IS NOT NULL)
    AND NOT regexp_full_match(stock_code, '[A-Z]') AND length(stock_code) >= 5
    AND price IS NOT NULL AND price >= 0.01
)
SELECT customer_id, min(invoice_date) AS first_line, max(invoice_date) AS last_line,
       CAST(count(DISTINCT invoice) AS BIGINT) AS invoices,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_bought,
       CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS units_returned,
       coalesce(sum(quantity * price) FILTER (WHERE quantity > 0), 0.0) AS gross
FROM k GROUP BY customer_id"""

STREAMING_HOURLY_COUNTRY_LINES_SQL = "WITH " + RAW_LINES_CTE + """
SELECT date_trunc('hour', invoice_date) AS window_start, country,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT invoice) AS BIGINT) AS invoices
FROM raw WHERE invoice_date IS NOT NULL
GROUP BY 1, 2"""

STREAMING_CUSTOMER_SESSIONS_SQL = "WITH " + RAW_LINES_CTE + """,
l AS (SELECT customer_id, invoice_date, invoice FROM raw WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
t AS (SELECT DISTINCT customer_id, invoice_date FROM l),
g AS (
  SELECT customer_id, invoice_date,
         CASE WHEN lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) IS NULL
                OR invoice_date > lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)
                                  + INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS is_new
  FROM t
),
s AS (
  SELECT customer_id, invoice_date,
         sum(is_new) OVER (PARTITION BY customer_id ORDER BY invoice_date ROWS UNBOUNDED PRECEDING) AS sid
  FROM g
),
ss AS (SELECT customer_id, invoice_date, min(invoice_date) OVER (PARTITION BY customer_id, sid) AS session_start FROM s)
SELECT l.customer_id, ss.session_start, max(l.invoice_date) AS session_end,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT l.invoice) AS BIGINT) AS invoices
FROM l JOIN ss USING (customer_id, invoice_date)
GROUP BY l.customer_id, ss.session_start"""

STREAMING_PROFILE_REQUEST_COUNTS_SQL = """
WITH r AS (
  SELECT request_id, min(customer_id) AS customer_id, min(requested_at) AS requested_at,
         min(lower(trim(requested_by, ' \t'))) AS viewer
  FROM profile_requests GROUP BY request_id
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at, CAST(count(DISTINCT viewer) AS BIGINT) AS viewers
FROM r GROUP BY customer_id"""
