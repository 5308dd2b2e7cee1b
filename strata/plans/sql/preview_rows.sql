WITH {{silver}}
SELECT reading_id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species
FROM silver
ORDER BY sepal_length_cm NULLS FIRST, sepal_width_cm NULLS FIRST, petal_length_cm NULLS FIRST,
         petal_width_cm NULLS FIRST, species NULLS FIRST
LIMIT 10
