-- uses: prospect_sites, current_rivals, sales_portfolio
SELECT rut, segmento,
       (SELECT min(razon_social) FROM legal_names WHERE rut10 = p.rut AND razon_social <> '') AS razon_social,
       (SELECT min(ejecutivo) FROM sales_portfolio s WHERE s.rut = p.rut AND ejecutivo <> '') AS ejecutivo,
       count(DISTINCT (address_id, unit_id)) AS sites, count(*) FILTER (rival = 'entel') AS entel_sites,
       count(*) FILTER (rival = 'mundo') AS mundo_sites, count(*) FILTER (rival = 'wom') AS wom_sites
FROM prospect_sites p
JOIN current_rivals USING (address_id)
WHERE estado_fibra = 'Disponible' AND rival IN ('entel', 'mundo', 'wom')
GROUP BY rut, segmento
