-- uses: inventory_dedup, subscription_rollup, competitor_flags, project_status
SELECT DISTINCT calle, altura, complemento, depto, comuna, oc, latitud, longitud, idavba, estado_despliegue,
       semanas_liberacion, fecha_liberacion, 'Ocupada' AS estado_fibra, vacancia, areatel_contratado,
       productos_contratados, velocidad_contratada, rut_contratado, segmento_contratado, id_direccion_xygo,
       id_dependencia_xygo, competencia, claro, entel, gtd, mundo, telsur, vtr, wom,
       coalesce(mes_gratis, 0) AS mes_gratis
FROM inventory_dedup
LEFT JOIN subscription_rollup ON service_id = areatel_contratado
LEFT JOIN competitor_flags ON id_direccion = id_direccion_xygo
LEFT JOIN project_status ON identificador = idavba
