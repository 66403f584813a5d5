-- uses: typed_inventory_loads
SELECT load_date, comuna_xygo AS comuna, count(*) AS row_count,
       count(*) FILTER (osp_areatel <> '') AS occupied_rows, count(*) FILTER (osp_areatel = '') AS vacant_rows,
       count(*) FILTER (osp_areatel IS NULL) AS unknown_rows,
       count(*) FILTER (address_id IS NULL OR unit_id IS NULL) AS unplaced_rows
FROM typed_inventory_loads
GROUP BY load_date, comuna
