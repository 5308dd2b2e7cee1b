WITH {{silver}}
SELECT 'sepal_length_cm' AS column_a, 'sepal_width_cm' AS column_b, count(*) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL) AS pairs, CASE WHEN (CAST(covar_samp(sepal_length_cm, sepal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL) * stddev_samp(sepal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL), 0) AS VARCHAR) IN ('nan', '-nan')) THEN covar_samp(sepal_length_cm, sepal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL) * stddev_samp(sepal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL), 0) ELSE greatest(-1.0, least(1.0, covar_samp(sepal_length_cm, sepal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL) * stddev_samp(sepal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL), 0))) END AS correlation FROM silver
UNION ALL
SELECT 'sepal_length_cm' AS column_a, 'petal_length_cm' AS column_b, count(*) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL) AS pairs, CASE WHEN (CAST(covar_samp(sepal_length_cm, petal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL) * stddev_samp(petal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL), 0) AS VARCHAR) IN ('nan', '-nan')) THEN covar_samp(sepal_length_cm, petal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL) * stddev_samp(petal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL), 0) ELSE greatest(-1.0, least(1.0, covar_samp(sepal_length_cm, petal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL) * stddev_samp(petal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_length_cm IS NOT NULL), 0))) END AS correlation FROM silver
UNION ALL
SELECT 'sepal_length_cm' AS column_a, 'petal_width_cm' AS column_b, count(*) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) AS pairs, CASE WHEN (CAST(covar_samp(sepal_length_cm, petal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0) AS VARCHAR) IN ('nan', '-nan')) THEN covar_samp(sepal_length_cm, petal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0) ELSE greatest(-1.0, least(1.0, covar_samp(sepal_length_cm, petal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_length_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE sepal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0))) END AS correlation FROM silver
UNION ALL
SELECT 'sepal_width_cm' AS column_a, 'petal_length_cm' AS column_b, count(*) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL) AS pairs, CASE WHEN (CAST(covar_samp(sepal_width_cm, petal_length_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL) / nullif(stddev_samp(sepal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL) * stddev_samp(petal_length_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL), 0) AS VARCHAR) IN ('nan', '-nan')) THEN covar_samp(sepal_width_cm, petal_length_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL) / nullif(stddev_samp(sepal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL) * stddev_samp(petal_length_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL), 0) ELSE greatest(-1.0, least(1.0, covar_samp(sepal_width_cm, petal_length_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL) / nullif(stddev_samp(sepal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL) * stddev_samp(petal_length_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL), 0))) END AS correlation FROM silver
UNION ALL
SELECT 'sepal_width_cm' AS column_a, 'petal_width_cm' AS column_b, count(*) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL) AS pairs, CASE WHEN (CAST(covar_samp(sepal_width_cm, petal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0) AS VARCHAR) IN ('nan', '-nan')) THEN covar_samp(sepal_width_cm, petal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0) ELSE greatest(-1.0, least(1.0, covar_samp(sepal_width_cm, petal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(sepal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE sepal_width_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0))) END AS correlation FROM silver
UNION ALL
SELECT 'petal_length_cm' AS column_a, 'petal_width_cm' AS column_b, count(*) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) AS pairs, CASE WHEN (CAST(covar_samp(petal_length_cm, petal_width_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(petal_length_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0) AS VARCHAR) IN ('nan', '-nan')) THEN covar_samp(petal_length_cm, petal_width_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(petal_length_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0) ELSE greatest(-1.0, least(1.0, covar_samp(petal_length_cm, petal_width_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) / nullif(stddev_samp(petal_length_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL) * stddev_samp(petal_width_cm) FILTER (WHERE petal_length_cm IS NOT NULL AND petal_width_cm IS NOT NULL), 0))) END AS correlation FROM silver
