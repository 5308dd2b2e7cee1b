WITH {{bronze}}
SELECT * FROM bronze
