bronze AS (
    SELECT reading_id, site_code, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target,
           CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species,
           measured_at, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _ingestion_timestamp,
           source AS _source, source_version AS _source_version
    FROM flower_readings
)
