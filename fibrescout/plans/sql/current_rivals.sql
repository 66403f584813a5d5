-- uses: rival_sightings
SELECT DISTINCT id_direccion AS address_id, rival
FROM rival_sightings
WHERE present AND load_month = DATE '2024-06-01'
