WITH {{silver_long}},
v AS (SELECT date_trunc('month', CAST(timezone('UTC', measured_at) AS DATE)) AS month, column_name, floor(value / 0.5) AS bin
      FROM silver_long WHERE measured_at IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))),
cell AS (SELECT month, column_name, bin, count(*) AS c FROM v GROUP BY ALL),
month_rows AS (SELECT month, column_name, sum(c) AS rows FROM cell GROUP BY ALL),
whole AS (SELECT column_name, bin, sum(c) AS cq FROM cell GROUP BY ALL),
whole_rows AS (SELECT column_name, sum(cq) AS nq FROM whole GROUP BY ALL),
q AS (SELECT w.column_name, w.bin, greatest(w.cq / r.nq, 0.0001) AS q FROM whole w JOIN whole_rows r USING (column_name)),
grid AS (SELECT m.month, m.column_name, m.rows, q.bin, q.q FROM month_rows m JOIN q USING (column_name)),
shares AS (
    SELECT g.month, g.column_name, g.rows, g.q, greatest(coalesce(c.c, 0) / g.rows, 0.0001) AS p
    FROM grid g LEFT JOIN cell c ON c.month = g.month AND c.column_name = g.column_name AND c.bin = g.bin)
SELECT CAST(month AS DATE) AS month, column_name, CAST(rows AS BIGINT) AS rows, sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY month, column_name, rows
