-- uses: typed_inventory_loads
SELECT osp_calle AS calle, osp_altura AS altura, osp_cpn AS complemento, osp_depto AS depto,
       osp_areatel AS areatel_contratado, idavba, latitud, longitud, comuna_xygo AS comuna,
       osp_planta_gl AS oc, address_id AS id_direccion_xygo, unit_id AS id_dependencia_xygo,
       osp_eqpt_disponibles AS vacancia
FROM typed_inventory_loads
WHERE load_date = (SELECT max(load_date) FROM fibre_inventory)
