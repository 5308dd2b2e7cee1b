WITH {{bronze}},
keyed AS (
    SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species, reading_id,
           count(*) OVER (PARTITION BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species) AS rows,
           row_number() OVER (PARTITION BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species
                              ORDER BY reading_id, measured_at NULLS LAST, site_code) AS rn
    FROM bronze),
per_key AS (
    SELECT *, sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL
              AND petal_width_cm IS NOT NULL AND species IS NOT NULL AS complete
    FROM keyed WHERE rn = 1)
SELECT sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species, rows,
       CASE WHEN complete THEN reading_id END AS kept_reading_id,
       CASE WHEN complete THEN rows - 1 ELSE rows END AS dropped_rows,
       CASE WHEN complete THEN 'duplicate' ELSE 'incomplete' END AS reason
FROM per_key
WHERE CASE WHEN complete THEN rows - 1 ELSE rows END > 0
