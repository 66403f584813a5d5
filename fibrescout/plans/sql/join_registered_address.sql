-- uses: inventory_dedup, address_companies
SELECT id_direccion_xygo, id_dependencia_xygo, * EXCLUDE (id_direccion_xygo, id_dependencia_xygo)
FROM inventory_dedup
SEMI JOIN address_companies ON address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo
