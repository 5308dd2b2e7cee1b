WITH {{silver}}
SELECT species, target, CASE WHEN (CAST(avg(sepal_area_cm2) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_area_cm2) ELSE CAST(round(CAST(CAST(avg(sepal_area_cm2) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_area_cm2, CASE WHEN (CAST(avg(petal_area_cm2) AS VARCHAR) IN ('nan', '-nan')) THEN avg(petal_area_cm2) ELSE CAST(round(CAST(CAST(avg(petal_area_cm2) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_petal_area_cm2, CASE WHEN (CAST(avg(sepal_petal_length_ratio) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_petal_length_ratio) ELSE CAST(round(CAST(CAST(avg(sepal_petal_length_ratio) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_petal_length_ratio, CASE WHEN (CAST(avg(sepal_petal_width_ratio) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_petal_width_ratio) ELSE CAST(round(CAST(CAST(avg(sepal_petal_width_ratio) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_petal_width_ratio
FROM silver GROUP BY species, target
