WITH {{silver_long}}
SELECT species, column_name, floor(value / 0.25) * 0.25 AS bin_start, count(*) AS count
FROM silver_long WHERE NOT (CAST(value AS VARCHAR) IN ('nan', '-nan')) GROUP BY ALL
