WITH {{silver}},
z AS (SELECT reading_id, upper(trim(site_code)) AS site_code, species, CASE WHEN NOT (CAST(sepal_length_cm_standardized AS VARCHAR) IN ('nan', '-nan')) THEN abs(sepal_length_cm_standardized) END AS a0, CASE WHEN NOT (CAST(sepal_width_cm_standardized AS VARCHAR) IN ('nan', '-nan')) THEN abs(sepal_width_cm_standardized) END AS a1, CASE WHEN NOT (CAST(petal_length_cm_standardized AS VARCHAR) IN ('nan', '-nan')) THEN abs(petal_length_cm_standardized) END AS a2, CASE WHEN NOT (CAST(petal_width_cm_standardized AS VARCHAR) IN ('nan', '-nan')) THEN abs(petal_width_cm_standardized) END AS a3 FROM silver)
SELECT reading_id, site_code, species, greatest(a0, a1, a2, a3) AS max_abs_z,
       concat_ws(',', CASE WHEN a0 > 3 THEN 'sepal_length_cm' END, CASE WHEN a1 > 3 THEN 'sepal_width_cm' END, CASE WHEN a2 > 3 THEN 'petal_length_cm' END, CASE WHEN a3 > 3 THEN 'petal_width_cm' END) AS outlier_columns
FROM z WHERE a0 > 3 OR a1 > 3 OR a2 > 3 OR a3 > 3
