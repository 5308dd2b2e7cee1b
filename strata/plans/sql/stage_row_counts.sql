WITH {{silver}}
SELECT 1 AS seq, 'bronze_loaded' AS stage, count(*) AS rows FROM bronze
UNION ALL SELECT 2, 'after_dedup', count(*) FROM deduplicated
UNION ALL SELECT 3, 'after_null_filter', count(*) FROM silver
UNION ALL SELECT 4, 'gold_input', count(*) FROM silver
UNION ALL SELECT 5, 'features_written', count(*) FROM silver
