WITH {{silver}}
SELECT reading_id, species, (sepal_length_cm - avg(sepal_length_cm) OVER (PARTITION BY species)) / nullif(stddev_samp(sepal_length_cm) OVER (PARTITION BY species), 0) AS sepal_length_cm_species_z, (sepal_width_cm - avg(sepal_width_cm) OVER (PARTITION BY species)) / nullif(stddev_samp(sepal_width_cm) OVER (PARTITION BY species), 0) AS sepal_width_cm_species_z, (petal_length_cm - avg(petal_length_cm) OVER (PARTITION BY species)) / nullif(stddev_samp(petal_length_cm) OVER (PARTITION BY species), 0) AS petal_length_cm_species_z, (petal_width_cm - avg(petal_width_cm) OVER (PARTITION BY species)) / nullif(stddev_samp(petal_width_cm) OVER (PARTITION BY species), 0) AS petal_width_cm_species_z
FROM silver
