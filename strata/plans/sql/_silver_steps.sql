deduplicated AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, species
            ORDER BY reading_id, measured_at NULLS LAST, site_code) AS rn
        FROM bronze)
    WHERE rn = 1
),
complete AS (
    SELECT * FROM deduplicated
    WHERE sepal_length_cm IS NOT NULL AND sepal_width_cm IS NOT NULL AND petal_length_cm IS NOT NULL
      AND petal_width_cm IS NOT NULL AND species IS NOT NULL
),
fitted AS (
    SELECT avg(sepal_length_cm) AS m1, stddev_samp(sepal_length_cm) AS s1,
           avg(sepal_width_cm) AS m2, stddev_samp(sepal_width_cm) AS s2,
           avg(petal_length_cm) AS m3, stddev_samp(petal_length_cm) AS s3,
           avg(petal_width_cm) AS m4, stddev_samp(petal_width_cm) AS s4
    FROM complete
),
silver AS (
    SELECT reading_id, site_code, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm,
           (sepal_length_cm - m1) / nullif(s1, 0) AS sepal_length_cm_standardized,
           (sepal_width_cm - m2) / nullif(s2, 0) AS sepal_width_cm_standardized,
           (petal_length_cm - m3) / nullif(s3, 0) AS petal_length_cm_standardized,
           (petal_width_cm - m4) / nullif(s4, 0) AS petal_width_cm_standardized,
           sepal_length_cm * sepal_width_cm AS sepal_area_cm2,
           petal_length_cm * petal_width_cm AS petal_area_cm2,
           sepal_length_cm / nullif(petal_length_cm, 0) AS sepal_petal_length_ratio,
           sepal_width_cm / nullif(petal_width_cm, 0) AS sepal_petal_width_ratio,
           CAST(target AS INTEGER) AS target, species, measured_at, _ingestion_timestamp,
           TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _silver_processed_timestamp,
           CAST(1.0 AS DOUBLE) AS _data_quality_score, '1.0.0' AS _transformation_version, _source
    FROM complete CROSS JOIN fitted
)
