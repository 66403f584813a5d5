-- uses: inventory_dedup, subscription_rollup, company_sites
SELECT *, (SELECT count(*) FROM company_sites WHERE rut = holder_rut) AS holder_sites
FROM (SELECT service_id AS line, right('0000000000' || rut_contratado, 10) AS holder_rut, address_id, unit_id,
             count(DISTINCT rut) AS site_companies
      FROM inventory_dedup
      JOIN subscription_rollup ON service_id = areatel_contratado
      JOIN company_sites ON address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo
      WHERE service_id <> '' AND rut_contratado IS NOT NULL
      GROUP BY 1, 2, 3, 4
      HAVING NOT bool_or(rut = right('0000000000' || rut_contratado, 10)))
