WITH rows AS (
    SELECT batch_id, count(*) AS rows,
           count(*) FILTER (WHERE sepal_length_cm IS NULL OR sepal_width_cm IS NULL OR petal_length_cm IS NULL
                            OR petal_width_cm IS NULL OR (CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END) IS NULL) AS incomplete,
           count(*) FILTER (WHERE target IS NOT NULL AND target NOT IN (0, 1, 2)) AS unknown_code
    FROM flower_readings GROUP BY batch_id),
distinct_rows AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT * FROM flower_readings) GROUP BY batch_id)
SELECT r.batch_id, r.rows, r.incomplete, r.rows - d.n AS duplicate_rows, r.unknown_code, r.incomplete / r.rows AS incomplete_rate
FROM rows r JOIN distinct_rows d ON r.batch_id = d.batch_id
