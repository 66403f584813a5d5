-- uses: inventory_dedup, project_status
SELECT DISTINCT idavba, * EXCLUDE (idavba, identificador)
FROM inventory_dedup
LEFT JOIN project_status ON identificador = idavba
