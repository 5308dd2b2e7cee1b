WITH {{centroids}}
SELECT reading_id, species, cs AS predicted_species, distance FROM best WHERE rn = 1
