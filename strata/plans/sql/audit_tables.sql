WITH {{silver}}
SELECT 'spark_catalog.strata_refinery.bronze_readings' AS table_name, count(*) AS row_count, 12 AS column_count, 'reading_id bigint, site_code string, sepal_length_cm double, sepal_width_cm double, petal_length_cm double, petal_width_cm double, target bigint, species string, measured_at timestamp, _ingestion_timestamp timestamp, _source string, _source_version string' AS schema FROM bronze
UNION ALL SELECT 'spark_catalog.strata_refinery.silver_readings', count(*), 22, 'reading_id bigint, site_code string, sepal_length_cm double, sepal_width_cm double, petal_length_cm double, petal_width_cm double, sepal_length_cm_standardized double, sepal_width_cm_standardized double, petal_length_cm_standardized double, petal_width_cm_standardized double, sepal_area_cm2 double, petal_area_cm2 double, sepal_petal_length_ratio double, sepal_petal_width_ratio double, target int, species string, measured_at timestamp, _ingestion_timestamp timestamp, _silver_processed_timestamp timestamp, _data_quality_score double, _transformation_version string, _source string' FROM silver
UNION ALL SELECT 'spark_catalog.strata_refinery.gold_species_summary', count(DISTINCT (species, target)), 25, 'species string, target int, record_count bigint, avg_sepal_length_cm double, std_sepal_length_cm double, min_sepal_length_cm double, max_sepal_length_cm double, avg_sepal_width_cm double, std_sepal_width_cm double, min_sepal_width_cm double, max_sepal_width_cm double, avg_petal_length_cm double, std_petal_length_cm double, min_petal_length_cm double, max_petal_length_cm double, avg_petal_width_cm double, std_petal_width_cm double, min_petal_width_cm double, max_petal_width_cm double, avg_sepal_area_cm2 double, avg_petal_area_cm2 double, avg_sepal_petal_length_ratio double, avg_sepal_petal_width_ratio double, _gold_processed_timestamp timestamp, _aggregation_version string' FROM silver
UNION ALL SELECT 'spark_catalog.strata_refinery.gold_reading_features', count(*), 28, 'record_id bigint, species string, target int, sepal_length_cm double, sepal_width_cm double, petal_length_cm double, petal_width_cm double, sepal_length_cm_standardized double, sepal_width_cm_standardized double, petal_length_cm_standardized double, petal_width_cm_standardized double, sepal_area_cm2 double, petal_area_cm2 double, total_area_cm2 double, sepal_petal_length_ratio double, sepal_petal_width_ratio double, sepal_length_x_petal_length double, sepal_width_x_petal_width double, sepal_length_percentile double, sepal_width_percentile double, petal_length_percentile double, petal_width_percentile double, is_setosa int, is_versicolor int, is_virginica int, _gold_processed_timestamp timestamp, _feature_engineering_version string, _is_ml_ready boolean' FROM silver
