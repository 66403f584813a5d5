-- uses: inventory_typed, inventory_dedup, address_companies, company_profile, footprint
SELECT comuna, count(*) FILTER (step = 'snapshot') AS snapshot_rows,
       count(*) FILTER (step = 'null line') AS null_line_rows, count(*) FILTER (step = 'kept') AS kept_rows,
       count(*) FILTER (step = 'registered') AS registered_rows,
       count(*) FILTER (step = 'targeted') AS targeted_rows, count(*) FILTER (step = 'footprint') AS footprint_rows
FROM (SELECT comuna, 'snapshot' AS step FROM inventory_typed
      UNION ALL SELECT comuna, 'null line' FROM inventory_typed WHERE areatel_contratado IS NULL
      UNION ALL SELECT comuna, 'kept' FROM inventory_dedup
      UNION ALL
      SELECT comuna, 'registered' FROM inventory_dedup
      SEMI JOIN address_companies ON address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo
      UNION ALL
      SELECT comuna, 'targeted' FROM inventory_dedup
      SEMI JOIN (FROM address_companies SEMI JOIN company_profile USING (rut))
             ON address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo
      UNION ALL SELECT comuna, 'footprint' FROM footprint)
GROUP BY comuna
