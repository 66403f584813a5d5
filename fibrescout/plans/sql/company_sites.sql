-- uses: typed_registry
SELECT DISTINCT rut, address_id, unit_id
FROM typed_registry
WHERE rut IS NOT NULL AND address_id IS NOT NULL AND unit_id IS NOT NULL
