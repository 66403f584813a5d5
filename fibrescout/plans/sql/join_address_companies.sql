-- uses: inventory_dedup, company_sites
SELECT id_direccion_xygo, id_dependencia_xygo, i.* EXCLUDE (id_direccion_xygo, id_dependencia_xygo), rut
FROM inventory_dedup i
JOIN company_sites ON address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo
