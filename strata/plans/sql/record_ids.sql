WITH {{silver}}
SELECT CAST(row_number() OVER (ORDER BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species) AS BIGINT)
           AS record_id,
       reading_id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species
FROM silver
