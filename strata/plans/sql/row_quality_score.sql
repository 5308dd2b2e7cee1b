SELECT reading_id, CAST(passed AS INTEGER) AS checks_passed, passed / 10.0 AS quality_score
FROM (SELECT reading_id, CASE WHEN sepal_length_cm IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN sepal_width_cm IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN petal_length_cm IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN petal_width_cm IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN NOT (CAST(sepal_length_cm AS VARCHAR) IN ('nan', '-nan')) AND sepal_length_cm > 0 AND sepal_length_cm < 20 THEN 1 ELSE 0 END + CASE WHEN NOT (CAST(sepal_width_cm AS VARCHAR) IN ('nan', '-nan')) AND sepal_width_cm > 0 AND sepal_width_cm < 20 THEN 1 ELSE 0 END + CASE WHEN NOT (CAST(petal_length_cm AS VARCHAR) IN ('nan', '-nan')) AND petal_length_cm > 0 AND petal_length_cm < 20 THEN 1 ELSE 0 END + CASE WHEN NOT (CAST(petal_width_cm AS VARCHAR) IN ('nan', '-nan')) AND petal_width_cm > 0 AND petal_width_cm < 20 THEN 1 ELSE 0 END + CASE WHEN (CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END) IS NOT NULL THEN 1 ELSE 0 END + CASE WHEN measured_at IS NOT NULL AND measured_at <= ingested_at THEN 1 ELSE 0 END AS passed FROM flower_readings)
