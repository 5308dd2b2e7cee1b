WITH last AS (
    SELECT upper(trim(site_code)) AS site_code, max(ingested_at) AS last_ingested_at
    FROM flower_readings WHERE ingested_at <= TIMESTAMPTZ '2026-12-31 00:00:00+00' GROUP BY 1)
SELECT s.site_code, l.last_ingested_at,
       l.last_ingested_at IS NULL OR l.last_ingested_at < TIMESTAMPTZ '2026-12-24 00:00:00+00' AS stale
FROM sites s LEFT JOIN last l ON s.site_code = l.site_code
WHERE s.active
