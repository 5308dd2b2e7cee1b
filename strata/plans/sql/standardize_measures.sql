WITH {{silver}}
SELECT reading_id, sepal_length_cm_standardized, sepal_width_cm_standardized, petal_length_cm_standardized, petal_width_cm_standardized FROM silver
