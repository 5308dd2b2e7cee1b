WITH {{bronze}}
SELECT *, CAST(timezone('UTC', measured_at) AS DATE) AS measured_date FROM bronze
