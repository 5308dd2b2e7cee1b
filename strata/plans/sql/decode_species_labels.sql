SELECT r.reading_id, r.target, c.species
FROM flower_readings r LEFT JOIN species_codes c ON r.target = c.code
