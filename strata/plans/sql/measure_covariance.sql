WITH {{silver}}
SELECT 'sepal_length_cm' AS column_a, 'sepal_length_cm' AS column_b, covar_samp(sepal_length_cm, sepal_length_cm) AS covariance FROM silver
UNION ALL
SELECT 'sepal_length_cm' AS column_a, 'sepal_width_cm' AS column_b, covar_samp(sepal_length_cm, sepal_width_cm) AS covariance FROM silver
UNION ALL
SELECT 'sepal_length_cm' AS column_a, 'petal_length_cm' AS column_b, covar_samp(sepal_length_cm, petal_length_cm) AS covariance FROM silver
UNION ALL
SELECT 'sepal_length_cm' AS column_a, 'petal_width_cm' AS column_b, covar_samp(sepal_length_cm, petal_width_cm) AS covariance FROM silver
UNION ALL
SELECT 'sepal_width_cm' AS column_a, 'sepal_length_cm' AS column_b, covar_samp(sepal_width_cm, sepal_length_cm) AS covariance FROM silver
UNION ALL
SELECT 'sepal_width_cm' AS column_a, 'sepal_width_cm' AS column_b, covar_samp(sepal_width_cm, sepal_width_cm) AS covariance FROM silver
UNION ALL
SELECT 'sepal_width_cm' AS column_a, 'petal_length_cm' AS column_b, covar_samp(sepal_width_cm, petal_length_cm) AS covariance FROM silver
UNION ALL
SELECT 'sepal_width_cm' AS column_a, 'petal_width_cm' AS column_b, covar_samp(sepal_width_cm, petal_width_cm) AS covariance FROM silver
UNION ALL
SELECT 'petal_length_cm' AS column_a, 'sepal_length_cm' AS column_b, covar_samp(petal_length_cm, sepal_length_cm) AS covariance FROM silver
UNION ALL
SELECT 'petal_length_cm' AS column_a, 'sepal_width_cm' AS column_b, covar_samp(petal_length_cm, sepal_width_cm) AS covariance FROM silver
UNION ALL
SELECT 'petal_length_cm' AS column_a, 'petal_length_cm' AS column_b, covar_samp(petal_length_cm, petal_length_cm) AS covariance FROM silver
UNION ALL
SELECT 'petal_length_cm' AS column_a, 'petal_width_cm' AS column_b, covar_samp(petal_length_cm, petal_width_cm) AS covariance FROM silver
UNION ALL
SELECT 'petal_width_cm' AS column_a, 'sepal_length_cm' AS column_b, covar_samp(petal_width_cm, sepal_length_cm) AS covariance FROM silver
UNION ALL
SELECT 'petal_width_cm' AS column_a, 'sepal_width_cm' AS column_b, covar_samp(petal_width_cm, sepal_width_cm) AS covariance FROM silver
UNION ALL
SELECT 'petal_width_cm' AS column_a, 'petal_length_cm' AS column_b, covar_samp(petal_width_cm, petal_length_cm) AS covariance FROM silver
UNION ALL
SELECT 'petal_width_cm' AS column_a, 'petal_width_cm' AS column_b, covar_samp(petal_width_cm, petal_width_cm) AS covariance FROM silver
