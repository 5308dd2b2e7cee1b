WITH d AS (
    SELECT upper(trim(site_code)) AS site_code,
           epoch_us(ingested_at) - epoch_us(measured_at) AS delay_us
    FROM flower_readings WHERE measured_at IS NOT NULL AND measured_at <= ingested_at)
SELECT site_code, count(*) AS readings, count(*) FILTER (WHERE delay_us > 86400000000) AS late_readings,
       CAST(floor(max(delay_us) / 1000000) AS BIGINT) AS max_delay_s,
       CAST(quantile_disc(CAST(floor(delay_us / 1000000) AS BIGINT), 0.5) AS BIGINT) AS median_delay_s
FROM d GROUP BY site_code
