-- uses: prospect_sites, typed_inventory_loads
SELECT rut, address_id, unit_id, segmento, max(load_date) AS last_occupied
FROM prospect_sites
JOIN typed_inventory_loads USING (address_id, unit_id)
WHERE estado_fibra = 'Disponible' AND osp_areatel <> ''
GROUP BY rut, address_id, unit_id, segmento
