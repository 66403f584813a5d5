-- The state of every site in every snapshot.
-- uses: typed_inventory_loads
SELECT load_date, address_id, unit_id, count(DISTINCT nullif(osp_areatel, '')) AS line_count,
       max(osp_eqpt_disponibles) AS vacancia,
       CASE WHEN line_count > 0 THEN 'Ocupada' WHEN vacancia > 0 THEN 'Disponible'
            WHEN vacancia = 0 THEN 'Sin Vacancia' WHEN vacancia IS NULL THEN 'No Disponible' END AS estado_fibra,
       min(comuna_xygo) AS comuna, min(idavba) AS idavba, min(osp_eq_id) AS equipment_id
FROM typed_inventory_loads
WHERE osp_areatel IS NOT NULL AND address_id IS NOT NULL AND unit_id IS NOT NULL
GROUP BY load_date, address_id, unit_id
