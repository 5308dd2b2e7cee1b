{{silver}},
silver_long AS (
    SELECT reading_id, site_code, species, measured_at, 'sepal_length_cm' AS column_name, sepal_length_cm AS value FROM silver
    UNION ALL SELECT reading_id, site_code, species, measured_at, 'sepal_width_cm', sepal_width_cm FROM silver
    UNION ALL SELECT reading_id, site_code, species, measured_at, 'petal_length_cm', petal_length_cm FROM silver
    UNION ALL SELECT reading_id, site_code, species, measured_at, 'petal_width_cm', petal_width_cm FROM silver
)
