WITH lines AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line, received_at FROM reading_files),
per_file AS (
    SELECT file_name, max(CASE WHEN line_no = 1 THEN line END) AS header,
           count(*) FILTER (WHERE line_no > 1 AND trim(line) <> '') AS data_lines, min(received_at) AS received_at
    FROM lines GROUP BY file_name)
SELECT header, count(*) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines, min(received_at) AS first_received_at
FROM per_file WHERE header IS NOT NULL GROUP BY header
