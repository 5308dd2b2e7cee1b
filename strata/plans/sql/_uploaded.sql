lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line, received_at FROM reading_files),
headers AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS header FROM lines WHERE line_no = 1),
data AS (
    SELECT l.file_name, l.line_no, l.line, h.header, string_split(l.line, ',') AS fields
    FROM lines l JOIN headers h ON l.file_name = h.file_name
    WHERE l.line_no > 1 AND trim(l.line) <> ''),
parsed AS (
    SELECT file_name, line_no, line, len(fields) <> len(header) AS bad_count,
           trim(fields[list_position(header, 'reading_id')]) AS rid, trim(fields[list_position(header, 'site_code')]) AS site, trim(fields[list_position(header, 'measured_at')]) AS t,
           trim(fields[list_position(header, 'sepal_length_cm')]) AS m1, trim(fields[list_position(header, 'sepal_width_cm')]) AS m2, trim(fields[list_position(header, 'petal_length_cm')]) AS m3,
           trim(fields[list_position(header, 'petal_width_cm')]) AS m4, trim(fields[list_position(header, 'target')]) AS code, trim(fields[list_position(header, 'species')]) AS sp
    FROM data),
typed AS (
    SELECT *,
           TRY_CAST(regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2) AS TIMESTAMP) AS ts,
           coalesce(regexp_full_match(rid, '^[+-]?[0-9]+$') AND TRY_CAST(rid AS BIGINT) IS NOT NULL, false) AS rid_ok
    FROM parsed),
checked AS (
    SELECT *,
           CASE WHEN bad_count THEN 'field_count'
                WHEN NOT rid_ok THEN 'bad_reading_id'
                WHEN NOT ((coalesce(m1, '') = '' OR upper(m1) = 'NA' OR regexp_full_match(m1, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')) AND (coalesce(m2, '') = '' OR upper(m2) = 'NA' OR regexp_full_match(m2, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')) AND (coalesce(m3, '') = '' OR upper(m3) = 'NA' OR regexp_full_match(m3, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')) AND (coalesce(m4, '') = '' OR upper(m4) = 'NA' OR regexp_full_match(m4, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')))
                    THEN 'bad_number'
                WHEN NOT (coalesce(code, '') = '' OR (regexp_full_match(code, '^[+-]?[0-9]+$') AND TRY_CAST(code AS BIGINT) IS NOT NULL))
                    THEN 'bad_target'
                WHEN NOT (coalesce(t, '') = '' OR (regexp_full_match(t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$') AND ts IS NOT NULL)) THEN 'bad_time'
           END AS reason
    FROM typed)
