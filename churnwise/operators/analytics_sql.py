"""Reference SQL (DuckDB dialect) for the business roll-ups."""

from churnwise.operators.cleaning_sql import CLEAN_LINES_CTE
from churnwise.operators.features_sql import FEATURES_CTE

MONTHLY_REVENUE_RETURNS_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT year, month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT invoice) AS BIGINT) AS invoices,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       coalesce(sum(total_amount) FILTER (WHERE quantity > 0), 0.0) AS gross_sales,
       coalesce(sum(total_amount) FILTER (WHERE quantity < 0), 0.0) AS returns_value,
       coalesce(sum(total_amount) FILTER (WHERE quantity > 0), 0.0)
         + coalesce(sum(total_amount) FILTER (WHERE quantity < 0), 0.0) AS net_revenue
FROM clean WHERE invoice_date IS NOT NULL
GROUP BY year, month"""

COHORT_RETENTION_MATRIX_SQL = "WITH " + CLEAN_LINES_CTE + """,
bought AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month, total_amount
  FROM clean WHERE quantity > 0 AND year(invoice_date) BETWEEN 2009 AND 2011
),
joined AS (SELECT customer_id, min(month) AS first_month FROM bought GROUP BY customer_id),
cohorts AS (SELECT first_month, count(*) AS cohort_customers FROM joined GROUP BY first_month),
months AS (
  SELECT first_month, cohort_customers, unnest(range(0, date_diff('month', first_month, (SELECT max(month) FROM bought)) + 1)) AS months_since
  FROM cohorts
),
active AS (
  SELECT first_month, date_diff('month', first_month, month) AS months_since,
         count(DISTINCT customer_id) AS customers, sum(total_amount) AS spend
  FROM bought JOIN joined USING (customer_id) GROUP BY ALL
)
SELECT first_month, CAST(months_since AS INTEGER) AS months_since, CAST(cohort_customers AS BIGINT) AS cohort_customers,
       CAST(coalesce(customers, 0) AS BIGINT) AS active_customers,
       CAST(coalesce(customers, 0) AS DOUBLE) / cohort_customers AS retention_rate, coalesce(spend, 0.0) AS gross_revenue
FROM months LEFT JOIN active USING (first_month, months_since)"""

PRODUCT_RETURN_RATES_SQL = "WITH " + CLEAN_LINES_CTE + """,
p AS (
  SELECT stock_code,
         CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(abs(sum(quantity) FILTER (WHERE quantity < 0)), 0) AS BIGINT) AS units_returned,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
         sum(total_amount) AS revenue
  FROM clean GROUP BY stock_code
)
SELECT stock_code, units_sold, units_returned,
       CAST(units_returned AS DOUBLE) / NULLIF(units_sold, 0) AS return_rate, customers, revenue
FROM p"""

INVOICE_SUMMARY_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT invoice, min(customer_id) AS customer_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       min(invoice_date) AS invoice_date, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(total_amount) AS value, bool_or(quantity < 0) AS has_return
FROM clean GROUP BY invoice"""

EXECUTIVE_KPIS_SQL = "WITH " + FEATURES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total_customers, avg(churned) AS churn_rate,
       coalesce(sum(monetary_gross) FILTER (WHERE churned = 1), 0.0) AS revenue_at_risk,
       coalesce(sum(monetary_gross) FILTER (WHERE churned = 0), 0.0) AS active_revenue
FROM features"""

ESTABLISHED_CUSTOMER_CHURN_REVENUE_SQL = "WITH " + FEATURES_CTE + """
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS DOUBLE) / NULLIF(count(*), 0) AS churn_rate,
       coalesce(sum(monetary_gross), 0.0) AS total_gross,
       coalesce(sum(monetary_gross) FILTER (WHERE churned = 1), 0.0) AS revenue_at_risk,
       coalesce(sum(monetary_gross) FILTER (WHERE churned <> 1), 0.0) AS active_revenue
FROM features"""

CHURN_BY_COUNTRY_SQL = "WITH " + FEATURES_CTE + """,
cc AS (
  SELECT customer_id,
         arg_min_null(country, (invoice_date, country IS NULL, coalesce(country, ''))) AS country
  FROM obs WHERE customer_id IN (SELECT customer_id FROM features) GROUP BY customer_id
)
SELECT cc.country, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS DOUBLE) / count(*) AS churn_rate,
       coalesce(sum(monetary_gross) FILTER (WHERE churned = 1), 0.0) AS revenue_at_risk
FROM features f JOIN cc USING (customer_id)
GROUP BY cc.country"""

CHURN_BY_ACQUISITION_MONTH_SQL = "WITH " + FEATURES_CTE + """
SELECT CAST(date_trunc('month', first_purchase_date) AS DATE) AS first_month,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS DOUBLE) / count(*) AS churn_rate,
       avg(monetary_gross) AS mean_gross, avg(frequency) AS mean_frequency
FROM features GROUP BY 1"""


def _cutoff_block(cutoff: str, tenure: str) -> str:
    return f"""
  SELECT TIMESTAMP '{cutoff}' AS cutoff, customer_id, churned, monetary_gross, recency
  FROM (
    WITH o AS (SELECT * FROM clean WHERE invoice_date < TIMESTAMP '{cutoff}'),
    e AS (
      SELECT customer_id, max(invoice_date) AS last_line,
             coalesce(sum(total_amount) FILTER (WHERE total_amount > 0), 0.0) AS monetary_gross
      FROM o GROUP BY customer_id
      HAVING min(invoice_date) <= TIMESTAMP '{tenure}' AND count(DISTINCT invoice) >= 2
    ),
    b AS (SELECT DISTINCT customer_id FROM clean WHERE invoice_date >= TIMESTAMP '{cutoff}' AND quantity > 0)
    SELECT e.customer_id, CASE WHEN b.customer_id IS NULL THEN 1 ELSE 0 END AS churned, e.monetary_gross,
           date_diff('second', e.last_line, TIMESTAMP '{cutoff}') // 86400 AS recency
    FROM e LEFT JOIN b USING (customer_id)
  )"""


# (cutoff, cutoff minus 90 days) for the five backtest cutoffs.
_BACKTEST = (
    ("2010-06-01 00:00:00", "2010-03-03 00:00:00"),
    ("2010-09-01 00:00:00", "2010-06-03 00:00:00"),
    ("2010-12-01 00:00:00", "2010-09-02 00:00:00"),
    ("2011-03-01 00:00:00", "2010-12-01 00:00:00"),
    ("2011-06-01 00:00:00", "2011-03-03 00:00:00"),
)

CHURN_RATE_BY_CUTOFF_SQL = "WITH " + CLEAN_LINES_CTE + """,
per_cutoff AS (""" + "\n  UNION ALL".join(
    _cutoff_block(c, t)
    for c, t in _BACKTEST
) + """
),
cutoffs AS (
  SELECT * FROM (VALUES (TIMESTAMP '2010-06-01'), (TIMESTAMP '2010-09-01'), (TIMESTAMP '2010-12-01'),
                        (TIMESTAMP '2011-03-01'), (TIMESTAMP '2011-06-01')) v(cutoff)
)
SELECT c.cutoff, CAST(count(p.customer_id) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE p.churned = 1) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE p.churned = 1) AS DOUBLE) / NULLIF(count(p.customer_id), 0) AS churn_rate,
       coalesce(sum(p.monetary_gross) FILTER (WHERE p.churned = 1), 0.0) AS revenue_at_risk,
       avg(p.recency) AS mean_recency
FROM cutoffs c LEFT JOIN per_cutoff p USING (cutoff)
GROUP BY c.cutoff"""

QUARTERLY_REVENUE_BRIDGE_SQL = "WITH " + CLEAN_LINES_CTE + """,
spend AS (
  SELECT customer_id, CAST(date_trunc('quarter', invoice_date) AS DATE) AS quarter, sum(total_amount) AS amount
  FROM clean WHERE quantity > 0 AND year(invoice_date) BETWEEN 2009 AND 2011 GROUP BY ALL
),
quarters AS (
  SELECT CAST(unnest(generate_series((SELECT min(quarter) FROM spend), (SELECT max(quarter) FROM spend), INTERVAL 3 MONTH)) AS DATE) AS quarter
),
customers AS (SELECT customer_id, min(quarter) AS joined FROM spend GROUP BY customer_id),
states AS (
  SELECT q.quarter, c.joined, n.amount AS now, b.amount AS before
  FROM quarters q CROSS JOIN customers c
  LEFT JOIN spend n ON n.customer_id = c.customer_id AND n.quarter = q.quarter
  LEFT JOIN spend b ON b.customer_id = c.customer_id AND b.quarter = q.quarter - INTERVAL 3 MONTH
)
SELECT quarter, coalesce(sum(now), 0.0) AS revenue,
       count(*) FILTER (WHERE joined = quarter) AS new_customers,
       count(*) FILTER (WHERE joined < quarter AND now IS NOT NULL AND before IS NULL) AS reactivated_customers,
       count(*) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL) AS kept_customers,
       count(*) FILTER (WHERE now IS NULL AND before IS NOT NULL) AS lost_customers,
       coalesce(sum(now) FILTER (WHERE joined = quarter), 0.0) AS new_revenue,
       coalesce(sum(now) FILTER (WHERE joined < quarter AND before IS NULL), 0.0) AS reactivated_revenue,
       coalesce(sum(now - before) FILTER (WHERE now > before), 0.0) AS expansion_revenue,
       coalesce(sum(now - before) FILTER (WHERE now < before), 0.0) AS contraction_revenue,
       -coalesce(sum(before) FILTER (WHERE now IS NULL), 0.0) AS lost_revenue
FROM states GROUP BY quarter"""

# Every unit lies at a level of its customer's pile of the product; a return takes what lies on top.
RETURNS_TRACED_TO_PURCHASES_SQL = "WITH " + CLEAN_LINES_CTE + """,
summed AS (
  SELECT *, sum(quantity) OVER w AS total FROM clean WHERE invoice_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date, quantity < 0, invoice ROWS UNBOUNDED PRECEDING)
),
piles AS (
  SELECT *, CAST(total - least(0, min(total) OVER w) AS BIGINT) AS height,
         row_number() OVER w AS place
  FROM summed
  WINDOW w AS (PARTITION BY customer_id, stock_code ORDER BY invoice_date, quantity < 0, invoice ROWS UNBOUNDED PRECEDING)
),
levels AS (
  SELECT customer_id, stock_code, place, quantity,
         unnest(CASE WHEN quantity > 0 THEN range(height - quantity, height) ELSE range(height, height - quantity) END) AS level
  FROM piles WHERE (customer_id, stock_code) IN (SELECT (customer_id, stock_code) FROM clean WHERE quantity < 0)
),
pairs AS (
  SELECT *, lag(place) OVER (PARTITION BY customer_id, stock_code, level ORDER BY place) AS sale,
         lag(quantity) OVER (PARTITION BY customer_id, stock_code, level ORDER BY place) AS sold
  FROM levels
),
matched AS (
  SELECT customer_id, stock_code, place, CASE WHEN sold > 0 THEN sale END AS sale, count(*) AS units
  FROM pairs WHERE quantity < 0 GROUP BY ALL
)
SELECT m.customer_id, m.stock_code, r.invoice AS return_invoice, p.invoice AS purchase_invoice, m.units,
       CAST(floor(epoch(r.invoice_date - p.invoice_date) / 86400) AS BIGINT) AS days_to_return,
       m.units * p.price AS sale_value, m.units * r.price AS refund_value
FROM matched m JOIN piles r USING (customer_id, stock_code, place)
LEFT JOIN piles p ON p.customer_id = m.customer_id AND p.stock_code = m.stock_code AND p.place = m.sale
UNION ALL
SELECT customer_id, stock_code, invoice, NULL, -quantity, NULL, NULL, -quantity * price
FROM clean WHERE invoice_date IS NULL AND quantity < 0"""
