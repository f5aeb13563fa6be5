"""Reference SQL (DuckDB dialect) for the ingest and cleaning tables.

Each constant is a complete query over views named like the input tables
(``invoice_lines``, ``admin_codes``). The tests compare the Spark jobs with
these statements; the CTE fragments are shared by the other ``*_sql``
modules so every statement states the cleaning rules the same way.
"""

# Raw lines: text trimmed of spaces and tabs, empty text and NaN prices null.
RAW_LINES_CTE = """
raw AS (
  SELECT NULLIF(trim(invoice, ' \t'), '') AS invoice,
         NULLIF(trim(stock_code, ' \t'), '') AS stock_code,
         NULLIF(trim(description, ' \t'), '') AS description,
         quantity,
         invoice_date,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         customer_id,
         NULLIF(trim(country, ' \t'), '') AS country
  FROM invoice_lines
)"""

KEPT_LINES_CTE = RAW_LINES_CTE + """,
staged AS (
  SELECT *,
    CASE
      WHEN stock_code IS NULL
        OR stock_code IN (SELECT stock_code FROM admin_codes WHERE stock_code IS NOT NULL)
        OR regexp_full_match(stock_code, '[A-Z]')
        OR length(stock_code) < 5 THEN 1
      WHEN price IS NULL OR price < 0.01 THEN 2
      ELSE 3
    END AS stage
  FROM raw
),
kept AS (SELECT * FROM staged WHERE stage = 3),
merged AS (
  SELECT invoice, stock_code, customer_id,
    CASE WHEN count(quantity) = count(*)
      THEN sum(abs(quantity) * price) / NULLIF(CAST(sum(abs(quantity)) AS DOUBLE), 0) END AS price,
    CASE WHEN count(quantity) = count(*) THEN CAST(sum(quantity) AS BIGINT) END AS quantity,
    coalesce(arg_min_null(description,
      (description IS NULL, invoice_date IS NULL, coalesce(invoice_date, TIMESTAMP '1900-01-01'), coalesce(description, ''))),
      'UNKNOWN') AS description,
    min(invoice_date) AS invoice_date,
    arg_min_null(country,
      (invoice_date IS NULL, coalesce(invoice_date, TIMESTAMP '1900-01-01'), country IS NULL, coalesce(country, ''))) AS country,
    count(*) AS line_count
  FROM kept
  GROUP BY invoice, stock_code, customer_id
)"""

CLEAN_LINES_CTE = KEPT_LINES_CTE + """,
clean AS (
  SELECT invoice, stock_code, customer_id, price, quantity, description, invoice_date, country,
         quantity * price AS total_amount,
         quantity < 0 AS is_return,
         CAST(year(invoice_date) AS INTEGER) AS year,
         CAST(month(invoice_date) AS INTEGER) AS month,
         CAST(day(invoice_date) AS INTEGER) AS day,
         dayname(invoice_date) AS day_of_week,
         CAST(hour(invoice_date) AS INTEGER) AS hour,
         CAST(invoice_date AS DATE) AS invoice_date_only
  FROM merged
  WHERE quantity IS NOT NULL AND quantity <> 0 AND price IS NOT NULL AND customer_id IS NOT NULL
)"""

RAW_LINES_INGEST_SQL = "WITH " + RAW_LINES_CTE + "\nSELECT * FROM raw"

CLEAN_INVOICE_LINES_SQL = "WITH " + CLEAN_LINES_CTE + "\nSELECT * FROM clean"

CLEANING_AUDIT_SQL = "WITH " + KEPT_LINES_CTE + """,
counts AS (
  SELECT
    (SELECT count(*) FROM raw) AS raw_rows,
    (SELECT count(*) FROM staged WHERE stage = 1) AS bad_code,
    (SELECT count(*) FROM staged WHERE stage = 2) AS bad_price,
    (SELECT count(*) FROM kept) AS to_merge,
    (SELECT count(*) FROM merged) AS groups,
    (SELECT count(*) FROM merged WHERE quantity IS NULL OR quantity = 0) AS zero_groups,
    (SELECT count(*) FROM merged WHERE quantity IS NOT NULL AND quantity <> 0 AND customer_id IS NULL) AS guest_groups
),
steps AS (
  SELECT 1 AS step, 'admin_code' AS rule, raw_rows AS rows_before, bad_code AS rows_removed FROM counts
  UNION ALL SELECT 2, 'invalid_price', raw_rows - bad_code, bad_price FROM counts
  UNION ALL SELECT 3, 'merge_duplicates', to_merge, to_merge - groups FROM counts
  UNION ALL SELECT 4, 'zero_quantity', groups, zero_groups FROM counts
  UNION ALL SELECT 5, 'missing_customer', groups - zero_groups, guest_groups FROM counts
)
SELECT CAST(step AS INTEGER) AS step, rule, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(rows_removed AS BIGINT) AS rows_removed, CAST(rows_before - rows_removed AS BIGINT) AS rows_after,
       CAST(rows_removed AS DOUBLE) / NULLIF(rows_before, 0) AS share_removed
FROM steps"""

DUPLICATE_LINE_GROUPS_SQL = "WITH " + KEPT_LINES_CTE + """
SELECT invoice, stock_code, customer_id, line_count,
       quantity AS merged_quantity, price AS merged_price,
       (quantity IS NOT NULL AND quantity <> 0 AND price IS NOT NULL AND customer_id IS NOT NULL) AS kept
FROM merged
WHERE line_count >= 2"""

SORT_TRANSACTIONS_SQL = "WITH " + CLEAN_LINES_CTE + """
SELECT invoice, stock_code, customer_id, invoice_date, quantity, price,
       row_number() OVER (ORDER BY customer_id NULLS LAST, stock_code COLLATE "C" NULLS LAST,
                                   invoice_date NULLS LAST, invoice NULLS LAST) AS position
FROM clean"""
