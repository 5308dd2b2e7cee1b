WITH {{silver}}
SELECT reading_id,
       CASE WHEN (CAST(sepal_length_cm * petal_length_cm AS VARCHAR) IN ('nan', '-nan')) THEN sepal_length_cm * petal_length_cm ELSE CAST(round(CAST(CAST(sepal_length_cm * petal_length_cm AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS sepal_length_x_petal_length,
       CASE WHEN (CAST(sepal_width_cm * petal_width_cm AS VARCHAR) IN ('nan', '-nan')) THEN sepal_width_cm * petal_width_cm ELSE CAST(round(CAST(CAST(sepal_width_cm * petal_width_cm AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS sepal_width_x_petal_width,
       CASE WHEN (CAST(sepal_area_cm2 + petal_area_cm2 AS VARCHAR) IN ('nan', '-nan')) THEN sepal_area_cm2 + petal_area_cm2 ELSE CAST(round(CAST(CAST(sepal_area_cm2 + petal_area_cm2 AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS total_area_cm2
FROM silver
