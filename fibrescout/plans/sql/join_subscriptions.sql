-- uses: inventory_dedup, subscription_rollup
SELECT areatel_contratado, * EXCLUDE (areatel_contratado, service_id)
FROM inventory_dedup
LEFT JOIN subscription_rollup ON service_id = areatel_contratado
