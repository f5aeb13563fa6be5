"""Reference SQL (DuckDB dialect) for the split sizes and class weights.

Which customers are held out depends on the hash, but how many per class
does not: the test seats are ceil(0.2 * n) split by largest remainder
(ties to class 1), so the training class counts and weights are fixed.
"""

from churnwise.operators.features_sql import FEATURES_CTE

CLASS_WEIGHTS_SQL = "WITH " + FEATURES_CTE + """,
c AS (SELECT churned, count(*) AS n FROM features GROUP BY churned),
t AS (SELECT CAST(ceil(0.2 * sum(n)) AS BIGINT) AS total, sum(n) AS n_all FROM c),
e AS (SELECT churned, n, CAST(total AS DOUBLE) * n / n_all AS exact FROM c, t),
f AS (SELECT churned, n, exact, floor(exact) AS fl, exact - floor(exact) AS frac FROM e),
r AS (SELECT *, row_number() OVER (ORDER BY frac DESC, churned DESC) AS rk FROM f),
q AS (
  SELECT churned, n,
         fl + CASE WHEN rk <= (SELECT total FROM t) - (SELECT sum(fl) FROM f) THEN 1 ELSE 0 END AS quota
  FROM r
),
tr AS (SELECT churned, CAST(n - quota AS BIGINT) AS class_count FROM q),
tot AS (
  SELECT sum(class_count) AS n_train,
         coalesce(sum(class_count) FILTER (WHERE churned = 0), 0) AS n0,
         coalesce(sum(class_count) FILTER (WHERE churned = 1), 0) AS n1
  FROM tr
),
classes AS (SELECT * FROM (VALUES (0), (1)) v(churned))
SELECT 'balanced' AS scheme, CAST(k.churned AS INTEGER) AS churned, coalesce(tr.class_count, 0) AS class_count,
       CAST(n_train AS DOUBLE) / NULLIF(2 * tr.class_count, 0) AS weight
FROM classes k LEFT JOIN tr USING (churned), tot
UNION ALL
SELECT 'scale_pos', CAST(k.churned AS INTEGER), coalesce(tr.class_count, 0),
       CASE WHEN k.churned = 0 THEN 1.0 ELSE CAST(n0 AS DOUBLE) / NULLIF(n1, 0) END
FROM classes k LEFT JOIN tr USING (churned), tot"""
