WITH {{silver}}
SELECT CAST(row_number() OVER (ORDER BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species) AS BIGINT)
           AS record_id,
       species, target, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
       sepal_length_cm_standardized, sepal_width_cm_standardized, petal_length_cm_standardized, petal_width_cm_standardized,
       sepal_area_cm2, petal_area_cm2, CASE WHEN (CAST(sepal_area_cm2 + petal_area_cm2 AS VARCHAR) IN ('nan', '-nan')) THEN sepal_area_cm2 + petal_area_cm2 ELSE CAST(round(CAST(CAST(sepal_area_cm2 + petal_area_cm2 AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS total_area_cm2,
       sepal_petal_length_ratio, sepal_petal_width_ratio,
       CASE WHEN (CAST(sepal_length_cm * petal_length_cm AS VARCHAR) IN ('nan', '-nan')) THEN sepal_length_cm * petal_length_cm ELSE CAST(round(CAST(CAST(sepal_length_cm * petal_length_cm AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS sepal_length_x_petal_length,
       CASE WHEN (CAST(sepal_width_cm * petal_width_cm AS VARCHAR) IN ('nan', '-nan')) THEN sepal_width_cm * petal_width_cm ELSE CAST(round(CAST(CAST(sepal_width_cm * petal_width_cm AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS sepal_width_x_petal_width,
       CASE WHEN count(*) OVER (PARTITION BY species) > 1
                 THEN CASE WHEN (CAST((rank() OVER (PARTITION BY species ORDER BY sepal_length_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) AS VARCHAR) IN ('nan', '-nan')) THEN (rank() OVER (PARTITION BY species ORDER BY sepal_length_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) ELSE CAST(round(CAST(CAST((rank() OVER (PARTITION BY species ORDER BY sepal_length_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END
                 ELSE 0.0 END AS sepal_length_percentile,
       CASE WHEN count(*) OVER (PARTITION BY species) > 1
                 THEN CASE WHEN (CAST((rank() OVER (PARTITION BY species ORDER BY sepal_width_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) AS VARCHAR) IN ('nan', '-nan')) THEN (rank() OVER (PARTITION BY species ORDER BY sepal_width_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) ELSE CAST(round(CAST(CAST((rank() OVER (PARTITION BY species ORDER BY sepal_width_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END
                 ELSE 0.0 END AS sepal_width_percentile,
       CASE WHEN count(*) OVER (PARTITION BY species) > 1
                 THEN CASE WHEN (CAST((rank() OVER (PARTITION BY species ORDER BY petal_length_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) AS VARCHAR) IN ('nan', '-nan')) THEN (rank() OVER (PARTITION BY species ORDER BY petal_length_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) ELSE CAST(round(CAST(CAST((rank() OVER (PARTITION BY species ORDER BY petal_length_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END
                 ELSE 0.0 END AS petal_length_percentile,
       CASE WHEN count(*) OVER (PARTITION BY species) > 1
                 THEN CASE WHEN (CAST((rank() OVER (PARTITION BY species ORDER BY petal_width_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) AS VARCHAR) IN ('nan', '-nan')) THEN (rank() OVER (PARTITION BY species ORDER BY petal_width_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) ELSE CAST(round(CAST(CAST((rank() OVER (PARTITION BY species ORDER BY petal_width_cm) - 1) / (count(*) OVER (PARTITION BY species) - 1) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END
                 ELSE 0.0 END AS petal_width_percentile,
       CASE WHEN species = 'setosa' THEN 1 ELSE 0 END AS is_setosa,
       CASE WHEN species = 'versicolor' THEN 1 ELSE 0 END AS is_versicolor,
       CASE WHEN species = 'virginica' THEN 1 ELSE 0 END AS is_virginica,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _gold_processed_timestamp, '1.0.0' AS _feature_engineering_version,
       true AS _is_ml_ready
FROM silver
