-- uses: inventory_dedup, subscription_rollup, address_companies
SELECT *,
       CASE WHEN registered
              OR segmento_contratado IN ('Corporaciones', 'Gran Empresa', 'Mediana', 'Pequeña', 'Micro')
            THEN 1 ELSE 0 END AS direccion_comercial
FROM (SELECT id_direccion_xygo, id_dependencia_xygo, areatel_contratado, rut_contratado, segmento_contratado,
             EXISTS (FROM address_companies
                     WHERE address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo) AS registered
      FROM inventory_dedup
      LEFT JOIN subscription_rollup ON service_id = areatel_contratado)
