-- uses: company_sites, site_availability
SELECT rut, count(*) AS sites, count(line_count) AS covered_sites,
       count(*) FILTER (estado_fibra = 'Ocupada') AS occupied_sites,
       count(*) FILTER (estado_fibra = 'Disponible') AS available_sites,
       count(*) FILTER (line_count IS NULL AND address_id IN (SELECT address_id FROM site_availability))
           AS building_only_sites,
       CASE covered_sites WHEN sites THEN 'full' WHEN 0 THEN 'none' ELSE 'partial' END AS coverage
FROM company_sites
LEFT JOIN site_availability USING (address_id, unit_id)
GROUP BY rut
