WITH times AS (SELECT * FROM (VALUES ('before', TIMESTAMPTZ '2026-08-01 00:00:00+00'), ('after', TIMESTAMPTZ '2026-09-01 00:00:00+00')) t (state, until)),
base AS (
    SELECT * FROM flower_readings f JOIN times ON f.ingested_at <= until
    QUALIFY row_number() OVER (PARTITION BY state, reading_id ORDER BY ingested_at DESC,
        sepal_length_cm DESC NULLS LAST, sepal_width_cm DESC NULLS LAST, petal_length_cm DESC NULLS LAST,
        petal_width_cm DESC NULLS LAST, target DESC NULLS LAST) = 1),
last AS (
    SELECT * FROM reading_corrections c JOIN times ON c.changed_at <= until
    QUALIFY row_number() OVER (PARTITION BY state, reading_id ORDER BY changed_at DESC, correction_id DESC) = 1),
current_at AS (
    SELECT b.state, b.reading_id, CASE WHEN op = 'upsert' THEN l.sepal_length_cm ELSE b.sepal_length_cm END AS sepal_length_cm,
           CASE WHEN op = 'upsert' THEN l.sepal_width_cm ELSE b.sepal_width_cm END AS sepal_width_cm,
           CASE WHEN op = 'upsert' THEN l.petal_length_cm ELSE b.petal_length_cm END AS petal_length_cm,
           CASE WHEN op = 'upsert' THEN l.petal_width_cm ELSE b.petal_width_cm END AS petal_width_cm,
           CASE WHEN op = 'upsert' THEN l.target ELSE b.target END AS target
    FROM base b LEFT JOIN last l ON l.state = b.state AND l.reading_id = b.reading_id AND l.changed_at >= b.ingested_at
    WHERE op IS NULL OR op <> 'delete')
SELECT coalesce(o.reading_id, n.reading_id) AS reading_id,
       CASE WHEN o.reading_id IS NULL THEN 'insert' WHEN n.reading_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       n.sepal_length_cm, n.sepal_width_cm, n.petal_length_cm, n.petal_width_cm, n.target
FROM (SELECT * FROM current_at WHERE state = 'before') o FULL JOIN (SELECT * FROM current_at WHERE state = 'after') n
  ON o.reading_id = n.reading_id
WHERE o.reading_id IS NULL OR n.reading_id IS NULL OR o.sepal_length_cm IS DISTINCT FROM n.sepal_length_cm OR o.sepal_width_cm IS DISTINCT FROM n.sepal_width_cm OR o.petal_length_cm IS DISTINCT FROM n.petal_length_cm OR o.petal_width_cm IS DISTINCT FROM n.petal_width_cm OR o.target IS DISTINCT FROM n.target
