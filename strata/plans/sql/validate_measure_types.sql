WITH lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line, received_at FROM reading_files),
headers AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS header FROM lines WHERE line_no = 1),
data AS (
    SELECT l.file_name, l.line_no, l.line, h.header, string_split(l.line, ',') AS fields
    FROM lines l JOIN headers h ON l.file_name = h.file_name
    WHERE l.line_no > 1 AND trim(l.line) <> '')
SELECT 'reading_id' AS column_name, 'bigint' AS target_type, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL, false)) AS invalid
FROM (SELECT trim(fields[list_position(header, 'reading_id')]) AS v FROM data WHERE len(fields) = len(header)) WHERE coalesce(v, '') <> ''
UNION ALL
SELECT 'sepal_length_cm' AS column_name, 'double' AS target_type, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(v, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false)) AS invalid
FROM (SELECT trim(fields[list_position(header, 'sepal_length_cm')]) AS v FROM data WHERE len(fields) = len(header)) WHERE coalesce(v, '') <> ''
UNION ALL
SELECT 'sepal_width_cm' AS column_name, 'double' AS target_type, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(v, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false)) AS invalid
FROM (SELECT trim(fields[list_position(header, 'sepal_width_cm')]) AS v FROM data WHERE len(fields) = len(header)) WHERE coalesce(v, '') <> ''
UNION ALL
SELECT 'petal_length_cm' AS column_name, 'double' AS target_type, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(v, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false)) AS invalid
FROM (SELECT trim(fields[list_position(header, 'petal_length_cm')]) AS v FROM data WHERE len(fields) = len(header)) WHERE coalesce(v, '') <> ''
UNION ALL
SELECT 'petal_width_cm' AS column_name, 'double' AS target_type, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(v, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), false)) AS invalid
FROM (SELECT trim(fields[list_position(header, 'petal_width_cm')]) AS v FROM data WHERE len(fields) = len(header)) WHERE coalesce(v, '') <> ''
UNION ALL
SELECT 'target' AS column_name, 'int' AS target_type, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(v, '^[+-]?[0-9]+$') AND TRY_CAST(v AS INTEGER) IS NOT NULL, false)) AS invalid
FROM (SELECT trim(fields[list_position(header, 'target')]) AS v FROM data WHERE len(fields) = len(header)) WHERE coalesce(v, '') <> ''
UNION ALL
SELECT 'measured_at' AS column_name, 'timestamp' AS target_type, count(*) AS checked,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(v, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$') AND TRY_CAST(regexp_extract(v, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 1) || ' ' || regexp_extract(v, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$', 2) AS TIMESTAMP) IS NOT NULL, false)) AS invalid
FROM (SELECT trim(fields[list_position(header, 'measured_at')]) AS v FROM data WHERE len(fields) = len(header)) WHERE coalesce(v, '') <> ''
