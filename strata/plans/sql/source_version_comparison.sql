SELECT source, source_version, count(*) AS rows,
       count(*) FILTER (WHERE sepal_length_cm IS NULL OR sepal_width_cm IS NULL OR petal_length_cm IS NULL OR petal_width_cm IS NULL)
           AS null_measure_rows,
       avg(petal_width_cm) FILTER (WHERE NOT (CAST(petal_width_cm AS VARCHAR) IN ('nan', '-nan'))) AS avg_petal_width_cm,
       count(*) FILTER (WHERE petal_width_cm = 0) AS zero_petal_width
FROM flower_readings GROUP BY source, source_version
