WITH delivered AS (
    SELECT DISTINCT reading_id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, false AS deleted,
           ingested_at AS valid_from, 0 AS kind, CAST(NULL AS BIGINT) AS cid
    FROM flower_readings),
corrected AS (
    SELECT reading_id,
           CASE WHEN op = 'delete' THEN NULL ELSE sepal_length_cm END, CASE WHEN op = 'delete' THEN NULL ELSE sepal_width_cm END,
           CASE WHEN op = 'delete' THEN NULL ELSE petal_length_cm END, CASE WHEN op = 'delete' THEN NULL ELSE petal_width_cm END,
           CASE WHEN op = 'delete' THEN NULL ELSE target END, op = 'delete', changed_at, 1, correction_id
    FROM reading_corrections WHERE reading_id IN (SELECT reading_id FROM flower_readings)),
events AS (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY valid_from, kind, cid NULLS FIRST,
        sepal_length_cm NULLS FIRST, sepal_width_cm NULLS FIRST, petal_length_cm NULLS FIRST, petal_width_cm NULLS FIRST,
        target NULLS FIRST) AS place
    FROM (SELECT * FROM delivered UNION ALL SELECT * FROM corrected)),
versions AS (
    SELECT e.* FROM events e LEFT JOIN events p ON p.reading_id = e.reading_id AND p.place = e.place - 1
    WHERE NOT (p.place IS NOT NULL AND e.kind = 0 AND p.kind = 0
        AND e.sepal_length_cm IS NOT DISTINCT FROM p.sepal_length_cm AND e.sepal_width_cm IS NOT DISTINCT FROM p.sepal_width_cm
        AND e.petal_length_cm IS NOT DISTINCT FROM p.petal_length_cm AND e.petal_width_cm IS NOT DISTINCT FROM p.petal_width_cm
        AND e.target IS NOT DISTINCT FROM p.target))
SELECT reading_id, CAST(row_number() OVER (PARTITION BY reading_id ORDER BY place) AS INTEGER) AS version,
       sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, deleted, valid_from,
       lead(valid_from) OVER (PARTITION BY reading_id ORDER BY place) AS valid_to
FROM versions
