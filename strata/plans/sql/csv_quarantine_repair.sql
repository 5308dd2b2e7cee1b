WITH {{uploaded}},
-- Quarantined lines with their clear faults mended, as further lines of the same checks.
mended AS (
    SELECT file_name, line_no, line, bad_count, rid, site,
           CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN t[7:10] || '-' || t[4:5] || '-' || t[1:2] || ' ' || t[12:16] || ':00' ELSE t END AS t,
           regexp_replace(m1, '^([-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)) ?[cC][mM]$', '\1') AS m1,
           regexp_replace(m2, '^([-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)) ?[cC][mM]$', '\1') AS m2,
           regexp_replace(m3, '^([-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)) ?[cC][mM]$', '\1') AS m3,
           regexp_replace(m4, '^([-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)) ?[cC][mM]$', '\1') AS m4,
           regexp_replace(code, '^([-+]?[0-9]+)[.]0+$', '\1') AS code, sp
    FROM checked WHERE reason IS NOT NULL),
numbers AS (
    SELECT *, TRY_CAST(replace(replace(t, 'T', ' '), 'Z', '') AS TIMESTAMP) AS ts,
           list_transform([m1, m2, m3, m4], lambda m: CASE WHEN m = '' OR upper(m) = 'NA' THEN NULL ELSE m END) AS m FROM mended)
SELECT file_name, line_no, CAST(rid AS BIGINT) AS reading_id, site AS site_code, CAST(m[1] AS DOUBLE) AS sepal_length_cm,
       CAST(m[2] AS DOUBLE) AS sepal_width_cm, CAST(m[3] AS DOUBLE) AS petal_length_cm, CAST(m[4] AS DOUBLE) AS petal_width_cm,
       CAST(nullif(code, '') AS BIGINT) AS target,
       CASE TRY_CAST(code AS BIGINT) WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species,
       nullif(lower(sp), '') AS species_label, timezone('UTC', ts) AS measured_at,
       TIMESTAMPTZ '2027-01-01 00:00:00+00' AS _ingestion_timestamp, 'csv_upload' AS _source
FROM numbers
WHERE NOT bad_count AND regexp_full_match(rid, '[-+]?[0-9]+') AND TRY_CAST(rid AS BIGINT) IS NOT NULL
  AND len(list_filter(m, lambda x: x IS NOT NULL AND NOT regexp_full_match(x, '[-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))) = 0
  AND (code = '' OR (regexp_full_match(code, '[-+]?[0-9]+') AND TRY_CAST(code AS BIGINT) IS NOT NULL))
  AND (t = '' OR (regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?') AND ts IS NOT NULL))
