-- uses: inventory_dedup, competitor_flags
SELECT id_direccion_xygo, * EXCLUDE (id_direccion_xygo, id_direccion) REPLACE (coalesce(mes_gratis, 0) AS mes_gratis)
FROM inventory_dedup
LEFT JOIN competitor_flags ON id_direccion = id_direccion_xygo
