WITH {{silver}}
SELECT species, CAST(position AS INTEGER) AS position, reading_id, petal_area_cm2 FROM (
    SELECT species, reading_id, petal_area_cm2,
           row_number() OVER (PARTITION BY species ORDER BY petal_area_cm2 DESC, reading_id, sepal_length_cm) AS position
    FROM silver WHERE NOT (CAST(petal_area_cm2 AS VARCHAR) IN ('nan', '-nan')))
WHERE position <= 10
