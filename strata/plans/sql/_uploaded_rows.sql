{{uploaded}},
uploaded_rows AS (
    SELECT file_name, line_no, TRY_CAST(rid AS BIGINT) AS reading_id, site AS site_code,
           CASE WHEN coalesce(m1, '') = '' OR upper(m1) = 'NA' THEN NULL ELSE TRY_CAST(m1 AS DOUBLE) END AS sepal_length_cm, CASE WHEN coalesce(m2, '') = '' OR upper(m2) = 'NA' THEN NULL ELSE TRY_CAST(m2 AS DOUBLE) END AS sepal_width_cm, CASE WHEN coalesce(m3, '') = '' OR upper(m3) = 'NA' THEN NULL ELSE TRY_CAST(m3 AS DOUBLE) END AS petal_length_cm, CASE WHEN coalesce(m4, '') = '' OR upper(m4) = 'NA' THEN NULL ELSE TRY_CAST(m4 AS DOUBLE) END AS petal_width_cm,
           CASE WHEN coalesce(code, '') = '' THEN NULL ELSE TRY_CAST(code AS BIGINT) END AS target,
           CASE TRY_CAST(code AS BIGINT) WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species,
           CASE WHEN lower(sp) = '' THEN NULL ELSE lower(sp) END AS species_label,
           timezone('UTC', ts) AS measured_at,
           TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _ingestion_timestamp, 'csv_upload' AS _source
    FROM checked WHERE reason IS NULL)
