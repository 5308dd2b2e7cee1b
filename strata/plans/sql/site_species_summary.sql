WITH {{silver}},
agg AS (SELECT upper(trim(site_code)) AS site_code, species, count(*) AS record_count, CASE WHEN (CAST(avg(sepal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_length_cm) ELSE CAST(round(CAST(CAST(avg(sepal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_length_cm, CASE WHEN (CAST(avg(sepal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN avg(sepal_width_cm) ELSE CAST(round(CAST(CAST(avg(sepal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_sepal_width_cm, CASE WHEN (CAST(avg(petal_length_cm) AS VARCHAR) IN ('nan', '-nan')) THEN avg(petal_length_cm) ELSE CAST(round(CAST(CAST(avg(petal_length_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_petal_length_cm, CASE WHEN (CAST(avg(petal_width_cm) AS VARCHAR) IN ('nan', '-nan')) THEN avg(petal_width_cm) ELSE CAST(round(CAST(CAST(avg(petal_width_cm) AS VARCHAR) AS DECIMAL(38, 20)), 3) AS DOUBLE) END AS avg_petal_width_cm
    FROM silver GROUP BY ALL)
SELECT a.site_code, a.species, s.site_name, s.habitat, a.record_count, a.avg_sepal_length_cm, a.avg_sepal_width_cm, a.avg_petal_length_cm, a.avg_petal_width_cm
FROM agg a LEFT JOIN sites s ON a.site_code = s.site_code
