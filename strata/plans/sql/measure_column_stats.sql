WITH {{silver}}
SELECT 'sepal_length_cm' AS column_name, count(*) AS rows, avg(sepal_length_cm) AS mean, stddev_samp(sepal_length_cm) AS stddev FROM silver
UNION ALL
SELECT 'sepal_width_cm' AS column_name, count(*) AS rows, avg(sepal_width_cm) AS mean, stddev_samp(sepal_width_cm) AS stddev FROM silver
UNION ALL
SELECT 'petal_length_cm' AS column_name, count(*) AS rows, avg(petal_length_cm) AS mean, stddev_samp(petal_length_cm) AS stddev FROM silver
UNION ALL
SELECT 'petal_width_cm' AS column_name, count(*) AS rows, avg(petal_width_cm) AS mean, stddev_samp(petal_width_cm) AS stddev FROM silver
