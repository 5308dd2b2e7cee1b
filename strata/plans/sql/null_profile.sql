WITH {{bronze}},
counts AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE sepal_length_cm IS NULL) AS c1,
           count(*) FILTER (WHERE sepal_width_cm IS NULL) AS c2,
           count(*) FILTER (WHERE petal_length_cm IS NULL) AS c3,
           count(*) FILTER (WHERE petal_width_cm IS NULL) AS c4,
           count(*) FILTER (WHERE species IS NULL) AS c5
    FROM bronze)
SELECT 'sepal_length_cm' AS column_name, CAST(c1 AS BIGINT) AS null_count, CAST(n AS BIGINT) AS total_rows FROM counts
UNION ALL SELECT 'sepal_width_cm', c2, n FROM counts
UNION ALL SELECT 'petal_length_cm', c3, n FROM counts
UNION ALL SELECT 'petal_width_cm', c4, n FROM counts
UNION ALL SELECT 'species', c5, n FROM counts
UNION ALL SELECT 'total_rows', n, n FROM counts
