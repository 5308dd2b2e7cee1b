WITH hours AS (
    SELECT DISTINCT upper(trim(site_code)) AS site_code,
           CAST(floor((epoch_us(ingested_at) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00')) / 3600000000) AS BIGINT) AS hour
    FROM flower_readings
    WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2027-01-01 00:00:00+00'),
gaps AS (
    SELECT site_code, hour, hour - coalesce(lag(hour) OVER (PARTITION BY site_code ORDER BY hour), -1) - 1 AS gap
    FROM hours),
per_site AS (SELECT site_code, count(*) AS n, max(gap) AS inner_gap, max(hour) AS last FROM gaps GROUP BY site_code)
SELECT s.site_code, coalesce(p.n, 0) AS hours_with_readings, 8760 - coalesce(p.n, 0) AS silent_hours,
       CAST(coalesce(greatest(p.inner_gap, 8760 - p.last - 1), 8760) AS BIGINT) AS longest_silence_hours,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' + p.last * INTERVAL 1 HOUR AS last_reporting_hour
FROM sites s LEFT JOIN per_site p ON s.site_code = p.site_code
WHERE s.active
