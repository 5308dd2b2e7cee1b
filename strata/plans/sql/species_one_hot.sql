WITH decoded AS (SELECT reading_id, CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species FROM flower_readings)
SELECT reading_id,
       CASE WHEN species = 'setosa' THEN 1 ELSE 0 END AS is_setosa,
       CASE WHEN species = 'versicolor' THEN 1 ELSE 0 END AS is_versicolor,
       CASE WHEN species = 'virginica' THEN 1 ELSE 0 END AS is_virginica
FROM decoded
