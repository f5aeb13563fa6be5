"""Reference SQL (DuckDB dialect) for the data-quality profiles."""

from churnwise.operators.cleaning_sql import CLEAN_LINES_CTE, RAW_LINES_CTE
from churnwise.operators.features_sql import FEATURES_CTE

THRESHOLD_VIOLATIONS_SQL = "WITH " + RAW_LINES_CTE + """
SELECT 'quantity' AS column_name, 0.0 AS threshold,
       CAST(count(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS violations,
       CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_values
FROM raw
UNION ALL
SELECT 'price', 0.0,
       CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT),
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT)
FROM raw"""

DATE_RANGE_VIOLATIONS_SQL = "WITH " + RAW_LINES_CTE + """
SELECT 'invoice_date' AS column_name, 2009 AS min_year, 2011 AS max_year,
       CAST(count(*) FILTER (WHERE year(invoice_date) < 2009 OR year(invoice_date) > 2011) AS BIGINT) AS violations,
       CAST(count(*) FILTER (WHERE invoice_date IS NULL) AS BIGINT) AS null_dates
FROM raw"""

MISSING_VALUE_SUMMARY_SQL = "WITH " + RAW_LINES_CTE + """,
n AS (
  SELECT 'invoice' AS column_name, count(*) FILTER (WHERE invoice IS NULL) AS null_count, count(*) AS total FROM raw
  UNION ALL SELECT 'stock_code', count(*) FILTER (WHERE stock_code IS NULL), count(*) FROM raw
  UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL), count(*) FROM raw
  UNION ALL SELECT 'quantity', count(*) FILTER (WHERE quantity IS NULL), count(*) FROM raw
  UNION ALL SELECT 'invoice_date', count(*) FILTER (WHERE invoice_date IS NULL), count(*) FROM raw
  UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FROM raw
  UNION ALL SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM raw
  UNION ALL SELECT 'country', count(*) FILTER (WHERE country IS NULL), count(*) FROM raw
)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       CAST(round(CAST(100.0 * null_count / total AS DECIMAL(38, 10)), 2) AS DOUBLE) AS null_pct,
       CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank
FROM n WHERE null_count > 0"""

DATASET_PROFILE_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, 16 AS n_columns,
       CAST(count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_customers,
       CAST(count(DISTINCT stock_code) + max(CASE WHEN stock_code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_products,
       CAST(count(DISTINCT invoice) + max(CASE WHEN invoice IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_invoices,
       CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_countries,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       date_diff('microsecond', min(invoice_date), max(invoice_date)) / 86400000000.0 AS span_days,
       date_diff('microsecond', min(invoice_date), max(invoice_date)) / 86400000000.0 / 30.0 AS span_months,
       min(quantity) AS quantity_min, max(quantity) AS quantity_max, avg(quantity) AS quantity_mean,
       min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean,
       sum(total_amount) AS total_revenue
FROM clean"""

RETURN_STATISTICS_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE is_return) AS BIGINT) AS return_lines,
       CAST(round(CAST(100.0 * count(*) FILTER (WHERE is_return) / NULLIF(count(*), 0) AS DECIMAL(38, 10)), 1) AS DOUBLE)
         AS return_line_pct,
       coalesce(sum(total_amount) FILTER (WHERE is_return), 0.0) AS returned_revenue
FROM clean"""

TOP_COUNTRIES_SQL = "WITH " + CLEAN_LINES_CTE + """,
c AS (SELECT country, count(*) AS lines FROM clean GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, country NULLS LAST) AS INTEGER) AS rank,
       country, CAST(lines AS BIGINT) AS lines,
       CAST(round(CAST(100.0 * lines / (SELECT sum(lines) FROM c) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS pct
FROM c
ORDER BY lines DESC, country NULLS LAST
LIMIT 3"""

FEATURE_CHECKS_SQL = "WITH " + FEATURES_CTE + """
SELECT 'negative_recency' AS check_name, CAST(count(*) FILTER (WHERE recency < 0) AS BIGINT) AS failures,
       count(*) FILTER (WHERE recency < 0) = 0 AS passed FROM features
UNION ALL SELECT 'zero_frequency', count(*) FILTER (WHERE frequency = 0), count(*) FILTER (WHERE frequency = 0) = 0 FROM features
UNION ALL SELECT 'null_label', count(*) FILTER (WHERE churned IS NULL), count(*) FILTER (WHERE churned IS NULL) = 0 FROM features
UNION ALL SELECT 'duplicate_customer', count(*) - count(DISTINCT customer_id), count(*) = count(DISTINCT customer_id) FROM features
UNION ALL SELECT 'negative_gross', count(*) FILTER (WHERE monetary_gross < 0), count(*) FILTER (WHERE monetary_gross < 0) = 0
  FROM features
UNION ALL SELECT 'negative_net', count(*) FILTER (WHERE monetary_net < 0), TRUE FROM features"""

FEATURE_REPORT_SQL = "WITH " + FEATURES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS n_customers, 18 AS n_columns,
       min(recency) AS recency_min, max(recency) AS recency_max, avg(recency) AS recency_mean,
       min(frequency) AS frequency_min, max(frequency) AS frequency_max, avg(frequency) AS frequency_mean,
       min(monetary_net) AS monetary_net_min, max(monetary_net) AS monetary_net_max, avg(monetary_net) AS monetary_net_mean,
       min(monetary_gross) AS monetary_gross_min, max(monetary_gross) AS monetary_gross_max,
       avg(monetary_gross) AS monetary_gross_mean,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE churned = 0) AS BIGINT) AS retained_customers,
       CAST(count(*) FILTER (WHERE has_returns) AS BIGINT) AS customers_with_returns,
       avg(return_rate) AS mean_return_rate,
       CAST(count(*) FILTER (WHERE monetary_net < 0) AS BIGINT) AS serial_returners
FROM features"""

SKEW_PROFILE_SQL = "WITH " + FEATURES_CTE + """
SELECT 'recency' AS feature, 'raw' AS stage, avg(recency) AS mean_value, CAST(max(recency) AS DOUBLE) AS max_value FROM features
UNION ALL SELECT 'recency', 'log1p', avg(ln(1 + recency)), max(ln(1 + recency)) FROM features
UNION ALL SELECT 'frequency', 'raw', avg(frequency), CAST(max(frequency) AS DOUBLE) FROM features
UNION ALL SELECT 'frequency', 'log1p', avg(ln(1 + frequency)), max(ln(1 + frequency)) FROM features
UNION ALL SELECT 'monetary_gross', 'raw', avg(monetary_gross), max(monetary_gross) FROM features
UNION ALL SELECT 'monetary_gross', 'log1p', avg(ln(1 + monetary_gross)), max(ln(1 + monetary_gross)) FROM features"""
