"""Reference SQL (DuckDB dialect) for the cohort, labels and feature tables.

Whole days are ``date_diff('second', a, b) // 86400`` (elapsed 24-hour
periods, ``b >= a``), matching Spark's ``timestamp_diff('DAY', a, b)``.
"""

from churnwise.operators.cleaning_sql import CLEAN_LINES_CTE


def features_cte(cutoff: str = "2011-06-01 00:00:00", tenure_cutoff: str = "2011-03-03 00:00:00") -> str:
    """CTEs ``obs``, ``outc``, ``elig``, ``labels`` and ``features`` after the clean CTEs."""
    return CLEAN_LINES_CTE + f""",
obs AS (SELECT * FROM clean WHERE invoice_date < TIMESTAMP '{cutoff}'),
outc AS (SELECT * FROM clean WHERE invoice_date >= TIMESTAMP '{cutoff}'),
seen AS (
  SELECT customer_id, min(invoice_date) AS first_line, CAST(count(DISTINCT invoice) AS BIGINT) AS invoices
  FROM obs GROUP BY customer_id
),
elig AS (
  SELECT * FROM seen WHERE first_line <= TIMESTAMP '{tenure_cutoff}' AND invoices >= 2
),
cobs AS (SELECT * FROM obs WHERE customer_id IN (SELECT customer_id FROM elig)),
basket AS (
  SELECT customer_id, avg(units) AS avg_items_per_basket
  FROM (SELECT customer_id, invoice, sum(quantity) AS units FROM cobs WHERE quantity > 0 GROUP BY 1, 2)
  GROUP BY 1
),
agg AS (
  SELECT customer_id,
         min(invoice_date) AS first_purchase_date,
         max(invoice_date) AS last_purchase_date,
         CAST(count(DISTINCT invoice) AS BIGINT) AS frequency,
         sum(total_amount) AS monetary_net,
         coalesce(sum(CASE WHEN total_amount > 0 THEN total_amount END), 0.0) AS monetary_gross,
         CAST(count(DISTINCT stock_code) AS BIGINT) AS unique_products,
         coalesce(avg(CASE WHEN quantity > 0 THEN quantity END), 0.0) AS avg_units_per_line,
         CAST(count(DISTINCT CASE WHEN quantity < 0 THEN invoice END) AS BIGINT) AS n_return_invoices,
         abs(coalesce(sum(CASE WHEN quantity < 0 THEN total_amount END), 0.0)) AS return_amount
  FROM cobs GROUP BY customer_id
),
labels AS (
  SELECT e.customer_id, CAST(CASE WHEN b.customer_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churned
  FROM elig e LEFT JOIN (SELECT DISTINCT customer_id FROM outc WHERE quantity > 0) b USING (customer_id)
),
features AS (
  SELECT a.customer_id,
         CAST(date_diff('second', a.last_purchase_date, TIMESTAMP '{cutoff}') // 86400 AS BIGINT) AS recency,
         a.frequency, a.monetary_net, a.monetary_gross, a.unique_products,
         a.first_purchase_date, a.last_purchase_date,
         coalesce(b.avg_items_per_basket, 0.0) AS avg_items_per_basket,
         a.avg_units_per_line,
         CAST(date_diff('second', a.first_purchase_date, a.last_purchase_date) // 86400 AS BIGINT) AS days_as_customer,
         CAST(a.frequency AS DOUBLE)
           / ((date_diff('second', a.first_purchase_date, a.last_purchase_date) // 86400 + 1) / 30.0) AS purchase_velocity,
         CAST(date_diff('second', a.first_purchase_date, a.last_purchase_date) // 86400 + 1 AS DOUBLE)
           / a.frequency AS avg_days_between_purchases,
         a.n_return_invoices, a.return_amount,
         CAST(a.n_return_invoices AS DOUBLE) / a.frequency AS return_rate,
         a.n_return_invoices > 0 AS has_returns,
         l.churned
  FROM agg a LEFT JOIN basket b USING (customer_id) JOIN labels l USING (customer_id)
)"""


FEATURES_CTE = features_cte()

CUSTOMER_CHURN_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

ELIGIBLE_CUSTOMERS_SQL = "WITH " + FEATURES_CTE + "\nSELECT customer_id, first_line, invoices FROM elig"

CHURN_LABELS_SQL = "WITH " + FEATURES_CTE + "\nSELECT customer_id, churned FROM labels"

COHORT_FUNNEL_SQL = "WITH " + FEATURES_CTE + """,
flags AS (
  SELECT first_line <= TIMESTAMP '2011-03-03 00:00:00' AS t, invoices >= 2 AS f FROM seen
)
SELECT CAST(count(*) AS BIGINT) AS total_customers,
       CAST(count(*) FILTER (WHERE t AND f) AS BIGINT) AS eligible,
       CAST(count(*) - count(*) FILTER (WHERE t AND f) AS BIGINT) AS excluded,
       100.0 * (count(*) - count(*) FILTER (WHERE t AND f)) / NULLIF(count(*), 0) AS excluded_pct,
       CAST(count(*) FILTER (WHERE NOT t) AS BIGINT) AS failed_tenure,
       CAST(count(*) FILTER (WHERE NOT f) AS BIGINT) AS failed_frequency,
       CAST(count(*) FILTER (WHERE NOT t AND NOT f) AS BIGINT) AS failed_both
FROM flags"""

RFM_METRICS_SQL = "WITH " + FEATURES_CTE + """
SELECT customer_id, recency, frequency, monetary_net, monetary_gross FROM features"""

BASKET_METRICS_SQL = "WITH " + FEATURES_CTE + """
SELECT customer_id, avg_items_per_basket, avg_units_per_line FROM features"""

CUSTOMER_LIFESPAN_SQL = "WITH " + FEATURES_CTE + """
SELECT customer_id, unique_products, first_purchase_date, last_purchase_date, days_as_customer FROM features"""

PURCHASE_CADENCE_SQL = "WITH " + FEATURES_CTE + """
SELECT customer_id, purchase_velocity, avg_days_between_purchases FROM features"""

RETURN_METRICS_SQL = "WITH " + FEATURES_CTE + """
SELECT customer_id, n_return_invoices, return_amount, return_rate, has_returns FROM features"""

LABEL_DISTRIBUTION_SQL = "WITH " + FEATURES_CTE + """
SELECT churned, CAST(count(*) AS BIGINT) AS customers,
       count(*) / sum(count(*)) OVER () AS share,
       sum(CASE WHEN churned = 1 THEN count(*) ELSE 0 END) OVER () / sum(count(*)) OVER () AS churn_rate
FROM labels GROUP BY churned"""

PREDICTOR_MATRIX_SQL = "WITH " + FEATURES_CTE + """
SELECT customer_id,
       CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
       monetary_net, monetary_gross, CAST(unique_products AS DOUBLE) AS unique_products,
       avg_items_per_basket, avg_units_per_line, CAST(days_as_customer AS DOUBLE) AS days_as_customer,
       purchase_velocity, avg_days_between_purchases, CAST(n_return_invoices AS DOUBLE) AS n_return_invoices,
       return_amount, return_rate, CASE WHEN has_returns THEN 1.0 ELSE 0.0 END AS has_returns, churned
FROM features"""

LIST_CUSTOMERS_SQL = "WITH " + FEATURES_CTE + """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS position FROM features"""

WINDOW_LEAKAGE_CHECK_SQL = "WITH " + CLEAN_LINES_CTE + """,
w AS (
  SELECT 'observation' AS "window", count(*) AS lines, min(invoice_date) AS first_date, max(invoice_date) AS last_date
  FROM clean WHERE invoice_date < TIMESTAMP '2011-06-01 00:00:00'
  UNION ALL
  SELECT 'outcome', count(*), min(invoice_date), max(invoice_date)
  FROM clean WHERE invoice_date >= TIMESTAMP '2011-06-01 00:00:00'
)
SELECT "window", CAST(lines AS BIGINT) AS lines, first_date, last_date,
       NOT coalesce((SELECT o.lines > 0 AND u.lines > 0 AND o.last_date >= u.first_date
                     FROM w o JOIN w u ON o."window" = 'observation' AND u."window" = 'outcome'), FALSE) AS leak_free
FROM w"""

STANDARDIZE_RFM_SQL = "WITH " + FEATURES_CTE + """,
x AS (
  SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary_gross) AS m FROM features
),
s AS (
  SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf, avg(m) AS mm, stddev_pop(m) AS sm FROM x
)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (r - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (f - mf) / sf END AS z_frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (m - mm) / sm END AS z_monetary
FROM x, s"""
