{{silver}},
finite AS (SELECT * FROM silver WHERE CAST(sepal_length_cm AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND CAST(sepal_width_cm AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND CAST(petal_length_cm AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf') AND CAST(petal_width_cm AS VARCHAR) NOT IN ('nan', '-nan', 'inf', '-inf')),
z AS (SELECT *,
       coalesce((sepal_length_cm - (SELECT avg(sepal_length_cm) FROM finite)) / nullif((SELECT stddev_samp(sepal_length_cm) FROM finite), 0), 0) AS z0,
       coalesce((sepal_width_cm - (SELECT avg(sepal_width_cm) FROM finite)) / nullif((SELECT stddev_samp(sepal_width_cm) FROM finite), 0), 0) AS z1,
       coalesce((petal_length_cm - (SELECT avg(petal_length_cm) FROM finite)) / nullif((SELECT stddev_samp(petal_length_cm) FROM finite), 0), 0) AS z2,
       coalesce((petal_width_cm - (SELECT avg(petal_width_cm) FROM finite)) / nullif((SELECT stddev_samp(petal_width_cm) FROM finite), 0), 0) AS z3 FROM finite),
c AS (SELECT species AS cs, avg(z0) AS c0, avg(z1) AS c1, avg(z2) AS c2, avg(z3) AS c3 FROM z GROUP BY species),
best AS (
    SELECT *, row_number() OVER (PARTITION BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species ORDER BY distance, cs) AS rn
    FROM (SELECT z.*, c.cs, sqrt(power(z.z0 - c.c0, 2) + power(z.z1 - c.c1, 2) + power(z.z2 - c.c2, 2) + power(z.z3 - c.c3, 2)) AS distance FROM z CROSS JOIN c))
