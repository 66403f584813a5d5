-- uses: site_states_by_load, typed_inventory_loads
WITH sites AS (
    SELECT age, address_id, unit_id, estado_fibra,
           coalesce(list(DISTINCT osp_areatel) FILTER (osp_areatel <> ''), []) AS lines
    FROM site_states_by_load
    JOIN typed_inventory_loads USING (load_date, address_id, unit_id)
    JOIN (SELECT load_date, row_number() OVER (ORDER BY load_date DESC) AS age
          FROM fibre_inventory GROUP BY load_date) USING (load_date)
    GROUP BY age, address_id, unit_id, estado_fibra)
SELECT address_id, unit_id,
       CASE WHEN b.age IS NULL THEN 'added' WHEN a.age IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       b.estado_fibra AS estado_before, a.estado_fibra AS estado_after,
       coalesce(len(a.lines), 0) - coalesce(len(list_intersect(a.lines, b.lines)), 0) AS lines_gained,
       coalesce(len(b.lines), 0) - coalesce(len(list_intersect(a.lines, b.lines)), 0) AS lines_lost
FROM (FROM sites WHERE age = 2) b
FULL JOIN (FROM sites WHERE age = 1) a USING (address_id, unit_id)
WHERE change_type <> 'changed' OR estado_before IS DISTINCT FROM estado_after OR lines_gained + lines_lost > 0
