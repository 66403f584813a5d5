-- uses: typed_inventory_loads
WITH loads AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_load,
           lead(load_date) OVER (ORDER BY load_date) AS next_load
    FROM fibre_inventory GROUP BY load_date),
whereabouts AS (
    SELECT osp_areatel AS line, load_date, previous_load, next_load, address_id, unit_id
    FROM typed_inventory_loads JOIN loads USING (load_date)
    WHERE osp_areatel <> '' AND address_id IS NOT NULL AND unit_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY osp_areatel, load_date ORDER BY address_id, unit_id)),
starts AS (
    SELECT *, lag((load_date, address_id, unit_id)) OVER (PARTITION BY line ORDER BY load_date)
              IS DISTINCT FROM (previous_load, address_id, unit_id) AS starts_period
    FROM whereabouts)
SELECT line, valid_from, last(next_load ORDER BY load_date) AS valid_to, address_id, unit_id,
       count(*)::INTEGER AS snapshots
FROM (SELECT *, max(load_date) FILTER (starts_period) OVER (PARTITION BY line ORDER BY load_date) AS valid_from
      FROM starts)
GROUP BY line, valid_from, address_id, unit_id
