WITH decoded AS (SELECT *, CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species FROM flower_readings)
SELECT reading_id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species
FROM decoded
WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL
  AND petal_width_cm IS NOT NULL AND species IS NOT NULL
