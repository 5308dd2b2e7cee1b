WITH {{silver}}
SELECT CAST(timezone('UTC', measured_at) AS DATE) AS measured_date, species, count(*) AS record_count,
       avg(petal_length_cm) AS avg_petal_length_cm, avg(sepal_length_cm) AS avg_sepal_length_cm
FROM silver WHERE measured_at IS NOT NULL GROUP BY ALL
