-- uses: typed_inventory_loads
SELECT osp_areatel AS line, min(load_date) OVER sightings AS first_seen, load_date AS last_seen,
       (count(DISTINCT load_date) OVER sightings)::INTEGER AS snapshots, address_id, unit_id,
       osp_eqpt_disponibles AS vacancia
FROM typed_inventory_loads
WHERE osp_areatel <> ''
WINDOW sightings AS (PARTITION BY osp_areatel)
QUALIFY 1 = row_number() OVER (sightings ORDER BY load_date DESC, address_id, unit_id, osp_eqpt_disponibles)
