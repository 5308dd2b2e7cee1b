WITH {{silver}},
z AS (SELECT * FROM silver WHERE sepal_length_cm_standardized IS NOT NULL AND NOT (CAST(sepal_length_cm_standardized AS VARCHAR) IN ('nan', '-nan'))
        AND sepal_width_cm_standardized IS NOT NULL AND NOT (CAST(sepal_width_cm_standardized AS VARCHAR) IN ('nan', '-nan'))
        AND petal_length_cm_standardized IS NOT NULL AND NOT (CAST(petal_length_cm_standardized AS VARCHAR) IN ('nan', '-nan'))
        AND petal_width_cm_standardized IS NOT NULL AND NOT (CAST(petal_width_cm_standardized AS VARCHAR) IN ('nan', '-nan')))
SELECT species, count(*) AS rows, avg(sepal_length_cm_standardized) AS sepal_length_cm_standardized_mean,
       avg(sepal_width_cm_standardized) AS sepal_width_cm_standardized_mean,
       avg(petal_length_cm_standardized) AS petal_length_cm_standardized_mean,
       avg(petal_width_cm_standardized) AS petal_width_cm_standardized_mean
FROM z GROUP BY species
