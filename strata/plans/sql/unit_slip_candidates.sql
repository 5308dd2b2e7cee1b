WITH {{silver_long}},
medians AS (SELECT species, column_name, quantile_disc(value, 0.5) AS median FROM silver_long GROUP BY ALL),
raw AS (
    SELECT reading_id, CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species, 'sepal_length_cm' AS column_name, sepal_length_cm AS value FROM flower_readings
    UNION ALL SELECT reading_id, CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END, 'sepal_width_cm', sepal_width_cm FROM flower_readings
    UNION ALL SELECT reading_id, CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END, 'petal_length_cm', petal_length_cm FROM flower_readings
    UNION ALL SELECT reading_id, CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END, 'petal_width_cm', petal_width_cm FROM flower_readings)
SELECT r.reading_id, r.species, r.column_name, r.value, r.value / nullif(m.median, 0) AS ratio
FROM raw r JOIN medians m ON r.species = m.species AND r.column_name = m.column_name
WHERE r.value / nullif(m.median, 0) BETWEEN 5 AND 20 AND NOT (CAST(r.value / nullif(m.median, 0) AS VARCHAR) IN ('nan', '-nan'))
