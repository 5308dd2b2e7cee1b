base AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingested_at DESC,
            sepal_length_cm DESC NULLS LAST, sepal_width_cm DESC NULLS LAST, petal_length_cm DESC NULLS LAST,
            petal_width_cm DESC NULLS LAST, target DESC NULLS LAST, measured_at DESC NULLS LAST, batch_id DESC,
            site_code DESC) AS rn FROM flower_readings)
    WHERE rn = 1),
last AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY changed_at DESC, correction_id DESC) AS rn
        FROM reading_corrections)
    WHERE rn = 1),
merged AS (
    SELECT b.*, l.op, l.correction_id, l.sepal_length_cm AS n1, l.sepal_width_cm AS n2, l.petal_length_cm AS n3,
           l.petal_width_cm AS n4, l.target AS nt, l.changed_at IS NOT NULL AND l.changed_at >= b.ingested_at AS applied
    FROM base b LEFT JOIN last l ON b.reading_id = l.reading_id),
current_readings AS (
    SELECT reading_id, batch_id, site_code,
           CASE WHEN applied AND op = 'upsert' THEN n1 ELSE sepal_length_cm END AS sepal_length_cm,
           CASE WHEN applied AND op = 'upsert' THEN n2 ELSE sepal_width_cm END AS sepal_width_cm,
           CASE WHEN applied AND op = 'upsert' THEN n3 ELSE petal_length_cm END AS petal_length_cm,
           CASE WHEN applied AND op = 'upsert' THEN n4 ELSE petal_width_cm END AS petal_width_cm,
           CASE WHEN applied AND op = 'upsert' THEN nt ELSE target END AS target,
           measured_at, ingested_at, CASE WHEN applied THEN correction_id END AS last_correction_id,
               source, source_version
    FROM merged WHERE NOT (applied AND op = 'delete'))
