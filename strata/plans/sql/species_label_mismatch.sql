WITH labelled AS (
    SELECT upper(trim(site_code)) AS site_code,
           trim(regexp_replace(lower(trim(species_label)), '^i\. ', '')) AS typed,
           CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS decoded
    FROM flower_readings WHERE species_label IS NOT NULL)
SELECT site_code,
       CASE WHEN typed NOT IN ('setosa', 'versicolor', 'virginica') THEN 'unknown_label'
            WHEN decoded IS NULL THEN 'unknown_code'
            WHEN typed = decoded THEN 'match' ELSE 'mismatch' END AS outcome,
       count(*) AS readings
FROM labelled GROUP BY ALL
