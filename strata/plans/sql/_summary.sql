SELECT species, target, count(*) AS record_count,
       CASE WHEN (CAST(avg(sepal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_length_cm) ELSE CAST(round(CAST(CAST(avg(sepal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_length_cm,
       CASE WHEN (CAST(stddev_samp(sepal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN stddev_samp(sepal_length_cm) ELSE CAST(round(CAST(CAST(stddev_samp(sepal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS std_sepal_length_cm,
       CASE WHEN (CAST(min(sepal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN min(sepal_length_cm) ELSE CAST(round(CAST(CAST(min(sepal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS min_sepal_length_cm,
       CASE WHEN (CAST(max(sepal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN max(sepal_length_cm) ELSE CAST(round(CAST(CAST(max(sepal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS max_sepal_length_cm,
       CASE WHEN (CAST(avg(sepal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_width_cm) ELSE CAST(round(CAST(CAST(avg(sepal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_width_cm,
       CASE WHEN (CAST(stddev_samp(sepal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN stddev_samp(sepal_width_cm) ELSE CAST(round(CAST(CAST(stddev_samp(sepal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS std_sepal_width_cm,
       CASE WHEN (CAST(min(sepal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN min(sepal_width_cm) ELSE CAST(round(CAST(CAST(min(sepal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS min_sepal_width_cm,
       CASE WHEN (CAST(max(sepal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN max(sepal_width_cm) ELSE CAST(round(CAST(CAST(max(sepal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS max_sepal_width_cm,
       CASE WHEN (CAST(avg(petal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN avg(petal_length_cm) ELSE CAST(round(CAST(CAST(avg(petal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_petal_length_cm,
       CASE WHEN (CAST(stddev_samp(petal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN stddev_samp(petal_length_cm) ELSE CAST(round(CAST(CAST(stddev_samp(petal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS std_petal_length_cm,
       CASE WHEN (CAST(min(petal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN min(petal_length_cm) ELSE CAST(round(CAST(CAST(min(petal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS min_petal_length_cm,
       CASE WHEN (CAST(max(petal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN max(petal_length_cm) ELSE CAST(round(CAST(CAST(max(petal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS max_petal_length_cm,
       CASE WHEN (CAST(avg(petal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN avg(petal_width_cm) ELSE CAST(round(CAST(CAST(avg(petal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_petal_width_cm,
       CASE WHEN (CAST(stddev_samp(petal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN stddev_samp(petal_width_cm) ELSE CAST(round(CAST(CAST(stddev_samp(petal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS std_petal_width_cm,
       CASE WHEN (CAST(min(petal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN min(petal_width_cm) ELSE CAST(round(CAST(CAST(min(petal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS min_petal_width_cm,
       CASE WHEN (CAST(max(petal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN max(petal_width_cm) ELSE CAST(round(CAST(CAST(max(petal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS max_petal_width_cm,
       CASE WHEN (CAST(avg(sepal_area_cm2) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_area_cm2) ELSE CAST(round(CAST(CAST(avg(sepal_area_cm2) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_area_cm2,
       CASE WHEN (CAST(avg(petal_area_cm2) AS VARCHAR) IN ('nan', '-nan')) THEN avg(petal_area_cm2) ELSE CAST(round(CAST(CAST(avg(petal_area_cm2) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_petal_area_cm2,
       CASE WHEN (CAST(avg(sepal_petal_length_ratio) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_petal_length_ratio) ELSE CAST(round(CAST(CAST(avg(sepal_petal_length_ratio) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_petal_length_ratio,
       CASE WHEN (CAST(avg(sepal_petal_width_ratio) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_petal_width_ratio) ELSE CAST(round(CAST(CAST(avg(sepal_petal_width_ratio) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_petal_width_ratio,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _gold_processed_timestamp, '1.0.0' AS _aggregation_version
FROM silver
GROUP BY species, target
ORDER BY target
