SELECT column_name, comment FROM (VALUES
    (0, 'reading_id', 'Reading id sent by the device; repeats when a reading is re-sent'),
    (1, 'site_code', 'Collection site code as delivered'),
    (2, 'sepal_length_cm', 'Sepal length in centimetres, as delivered'),
    (3, 'sepal_width_cm', 'Sepal width in centimetres, as delivered'),
    (4, 'petal_length_cm', 'Petal length in centimetres, as delivered'),
    (5, 'petal_width_cm', 'Petal width in centimetres, as delivered'),
    (6, 'target', 'Species code (0 = setosa, 1 = versicolor, 2 = virginica)'),
    (7, 'species', 'Species decoded from the code; NULL for an unknown code'),
    (8, 'measured_at', 'When the flower was measured (UTC)'),
    (9, '_ingestion_timestamp', 'Run time of the load that wrote the row'),
    (10, '_source', 'Sending software'),
    (11, '_source_version', 'Version of the sending software'),
    (12, NULL, 'Bronze layer: every raw flower reading as delivered, one row per delivered row, with the species decoded from its code and load lineage. It''s refreshed daily.')
) AS c(ord, column_name, comment)
ORDER BY ord
