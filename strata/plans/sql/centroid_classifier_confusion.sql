WITH {{centroids}}
SELECT species, cs AS predicted_species, count(*) AS rows FROM best WHERE rn = 1 GROUP BY species, cs
