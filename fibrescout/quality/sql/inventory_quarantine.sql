-- uses: typed_inventory_loads
SELECT id_direccion_xygo, id_dependencia_xygo, osp_areatel, osp_idavba, osp_lat, osp_lon,
       concat_ws(',',
           CASE WHEN osp_areatel IS NULL THEN 'null_line' END,
           CASE WHEN address_id IS NULL THEN 'bad_address' END,
           CASE WHEN unit_id IS NULL THEN 'bad_unit' END,
           CASE WHEN osp_idavba IS NOT NULL AND idavba IS NULL THEN 'bad_project' END,
           CASE WHEN (osp_lat IS NOT NULL AND latitud IS NULL) OR (osp_lon IS NOT NULL AND longitud IS NULL)
                THEN 'bad_coordinate' END) AS reasons
FROM typed_inventory_loads
WHERE load_date = (SELECT max(load_date) FROM fibre_inventory) AND reasons <> ''
