SELECT reading_id, batch_id, site_code, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, species_label, measured_at, ingested_at, source, source_version, notes FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at) AS rn FROM flower_readings)
WHERE rn = 1
