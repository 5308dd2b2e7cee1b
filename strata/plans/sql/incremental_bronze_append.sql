SELECT reading_id, site_code, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target,
       CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species, measured_at,
       CASE WHEN ingested_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00' THEN TIMESTAMPTZ '2026-07-01 06:00:00+00'
            ELSE TIMESTAMPTZ '2026-10-01 06:00:00+00' END AS _ingestion_timestamp,
       source AS _source, source_version AS _source_version, ingested_at
FROM flower_readings
WHERE ingested_at <= TIMESTAMPTZ '2026-10-01 00:00:00+00'
