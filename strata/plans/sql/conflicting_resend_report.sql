WITH tuples AS (
    SELECT reading_id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target, min(ingested_at) AS first_at, max(ingested_at) AS last_at
    FROM flower_readings GROUP BY reading_id, sepal_length_cm, sepal_width_cm, petal_length_cm, petal_width_cm, target)
SELECT reading_id, count(*) AS variants, min(first_at) AS first_ingested_at, max(last_at) AS last_ingested_at,
       concat_ws(',', CASE WHEN (min(sepal_length_cm) IS DISTINCT FROM max(sepal_length_cm) OR (count(*) FILTER (WHERE sepal_length_cm IS NULL) > 0 AND count(sepal_length_cm) > 0)) THEN 'sepal_length_cm' END, CASE WHEN (min(sepal_width_cm) IS DISTINCT FROM max(sepal_width_cm) OR (count(*) FILTER (WHERE sepal_width_cm IS NULL) > 0 AND count(sepal_width_cm) > 0)) THEN 'sepal_width_cm' END, CASE WHEN (min(petal_length_cm) IS DISTINCT FROM max(petal_length_cm) OR (count(*) FILTER (WHERE petal_length_cm IS NULL) > 0 AND count(petal_length_cm) > 0)) THEN 'petal_length_cm' END, CASE WHEN (min(petal_width_cm) IS DISTINCT FROM max(petal_width_cm) OR (count(*) FILTER (WHERE petal_width_cm IS NULL) > 0 AND count(petal_width_cm) > 0)) THEN 'petal_width_cm' END, CASE WHEN (min(target) IS DISTINCT FROM max(target) OR (count(*) FILTER (WHERE target IS NULL) > 0 AND count(target) > 0)) THEN 'target' END) AS changed_columns
FROM tuples GROUP BY reading_id HAVING count(*) > 1
