WITH {{silver}}
SELECT reading_id, species,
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
                 ELSE 0.0 END AS petal_width_percentile
FROM silver
