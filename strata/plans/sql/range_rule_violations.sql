SELECT * FROM (
SELECT 'null' AS rule, 'sepal_length_cm' AS column_name, source, count(*) FILTER (WHERE sepal_length_cm IS NULL) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'nan' AS rule, 'sepal_length_cm' AS column_name, source, count(*) FILTER (WHERE (CAST(sepal_length_cm AS VARCHAR) IN ('nan', '-nan'))) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'non_positive' AS rule, 'sepal_length_cm' AS column_name, source, count(*) FILTER (WHERE sepal_length_cm <= 0) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'too_large' AS rule, 'sepal_length_cm' AS column_name, source, count(*) FILTER (WHERE sepal_length_cm > 20 AND NOT (CAST(sepal_length_cm AS VARCHAR) IN ('nan', '-nan'))) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'null' AS rule, 'sepal_width_cm' AS column_name, source, count(*) FILTER (WHERE sepal_width_cm IS NULL) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'nan' AS rule, 'sepal_width_cm' AS column_name, source, count(*) FILTER (WHERE (CAST(sepal_width_cm AS VARCHAR) IN ('nan', '-nan'))) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'non_positive' AS rule, 'sepal_width_cm' AS column_name, source, count(*) FILTER (WHERE sepal_width_cm <= 0) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'too_large' AS rule, 'sepal_width_cm' AS column_name, source, count(*) FILTER (WHERE sepal_width_cm > 20 AND NOT (CAST(sepal_width_cm AS VARCHAR) IN ('nan', '-nan'))) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'null' AS rule, 'petal_length_cm' AS column_name, source, count(*) FILTER (WHERE petal_length_cm IS NULL) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'nan' AS rule, 'petal_length_cm' AS column_name, source, count(*) FILTER (WHERE (CAST(petal_length_cm AS VARCHAR) IN ('nan', '-nan'))) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'non_positive' AS rule, 'petal_length_cm' AS column_name, source, count(*) FILTER (WHERE petal_length_cm <= 0) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'too_large' AS rule, 'petal_length_cm' AS column_name, source, count(*) FILTER (WHERE petal_length_cm > 20 AND NOT (CAST(petal_length_cm AS VARCHAR) IN ('nan', '-nan'))) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'null' AS rule, 'petal_width_cm' AS column_name, source, count(*) FILTER (WHERE petal_width_cm IS NULL) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'nan' AS rule, 'petal_width_cm' AS column_name, source, count(*) FILTER (WHERE (CAST(petal_width_cm AS VARCHAR) IN ('nan', '-nan'))) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'non_positive' AS rule, 'petal_width_cm' AS column_name, source, count(*) FILTER (WHERE petal_width_cm <= 0) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'too_large' AS rule, 'petal_width_cm' AS column_name, source, count(*) FILTER (WHERE petal_width_cm > 20 AND NOT (CAST(petal_width_cm AS VARCHAR) IN ('nan', '-nan'))) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'unknown_code' AS rule, 'target' AS column_name, source, count(*) FILTER (WHERE target IS NOT NULL AND target NOT IN (0, 1, 2)) AS violations FROM flower_readings GROUP BY source
UNION ALL
SELECT 'future_time' AS rule, 'measured_at' AS column_name, source, count(*) FILTER (WHERE measured_at > ingested_at) AS violations FROM flower_readings GROUP BY source
) WHERE violations > 0
