WITH decoded AS (SELECT *, CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species FROM flower_readings)
SELECT reading_id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species FROM (
    SELECT *, row_number() OVER (
        PARTITION BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species
        ORDER BY reading_id, ingested_at) AS rn
    FROM decoded)
WHERE rn = 1
