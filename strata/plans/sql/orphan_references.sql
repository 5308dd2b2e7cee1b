SELECT 'reading_batch' AS check_name, count(*) AS checked,
       count(*) FILTER (WHERE batch_id NOT IN (SELECT batch_id FROM upload_batches)) AS orphans
FROM flower_readings
UNION ALL
SELECT 'reading_site', count(*),
       count(*) FILTER (WHERE upper(trim(site_code)) NOT IN (SELECT site_code FROM sites))
FROM flower_readings
UNION ALL
SELECT 'correction_reading', count(*),
       count(*) FILTER (WHERE reading_id NOT IN (SELECT reading_id FROM flower_readings))
FROM reading_corrections
