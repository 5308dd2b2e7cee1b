SELECT reading_id, ingested_at, count(*) AS copies
FROM flower_readings
GROUP BY reading_id, batch_id, site_code, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, species_label, measured_at, ingested_at, source, source_version, notes
HAVING count(*) >= 2
