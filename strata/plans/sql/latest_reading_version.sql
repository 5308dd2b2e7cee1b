WITH distinct_rows AS (SELECT DISTINCT reading_id, batch_id, site_code, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, species_label, measured_at, ingested_at, source, source_version, notes FROM flower_readings),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY reading_id) AS versions,
           row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC) AS rn
    FROM distinct_rows)
SELECT reading_id, batch_id, site_code, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, species_label, measured_at, ingested_at, source, source_version, notes, versions FROM ranked WHERE rn = 1
