WITH {{silver}},
daily AS (
    SELECT CAST(timezone('UTC', measured_at) AS DATE) AS measured_date, species, count(*) AS n, sum(petal_length_cm) AS s
    FROM silver WHERE measured_at IS NOT NULL GROUP BY ALL)
SELECT d.measured_date, d.species, CAST(sum(p.n) AS BIGINT) AS rolling_rows, sum(p.s) / sum(p.n) AS rolling_avg_petal_length_cm
FROM daily d JOIN daily p ON p.species = d.species
    AND p.measured_date BETWEEN d.measured_date - INTERVAL 6 DAY AND d.measured_date
GROUP BY d.measured_date, d.species
