WITH {{silver}}
SELECT * FROM silver
