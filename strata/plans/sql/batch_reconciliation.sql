WITH delivered AS (
    SELECT batch_id, count(*) AS delivered_rows, count(DISTINCT reading_id) AS distinct_readings
    FROM flower_readings GROUP BY batch_id)
SELECT coalesce(b.batch_id, d.batch_id) AS batch_id, b.declared_rows,
       coalesce(d.delivered_rows, 0) AS delivered_rows, coalesce(d.distinct_readings, 0) AS distinct_readings,
       CASE WHEN b.batch_id IS NULL THEN 'unknown_batch'
            WHEN b.declared_rows IS NULL THEN 'missing_declaration'
            WHEN b.declared_rows = coalesce(d.distinct_readings, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM upload_batches b FULL OUTER JOIN delivered d ON b.batch_id = d.batch_id
