WITH {{silver_long}},
clean AS (SELECT * FROM silver_long WHERE NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))),
q AS (SELECT species, column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM clean GROUP BY ALL)
SELECT c.reading_id, c.species, c.column_name, c.value, q.q1 - 1.5 * (q.q3 - q.q1) AS fence_low, q.q3 + 1.5 * (q.q3 - q.q1) AS fence_high
FROM clean c JOIN q ON c.species = q.species AND c.column_name = q.column_name
WHERE c.value < q.q1 - 1.5 * (q.q3 - q.q1) OR c.value > q.q3 + 1.5 * (q.q3 - q.q1)
