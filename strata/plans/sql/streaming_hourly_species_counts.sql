SELECT time_bucket(INTERVAL 1 HOUR, measured_at, 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, measured_at, 'UTC') + INTERVAL 1 HOUR AS window_end,
       CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species, count(*) AS readings
FROM flower_readings WHERE measured_at IS NOT NULL
GROUP BY ALL
