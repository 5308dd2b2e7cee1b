WITH {{silver}}
SELECT reading_id, sepal_area_cm2, petal_area_cm2, sepal_petal_length_ratio, sepal_petal_width_ratio FROM silver
