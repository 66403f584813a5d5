-- uses: site_availability, prospect_sites, project_status
SELECT idavba, fecha_liberacion, semanas_liberacion, sites, occupied_sites, available_sites,
       occupied_sites / sites AS take_up, coalesce(waiting, 0) AS open_prospects
FROM (SELECT idavba, count(*) AS sites, count(*) FILTER (estado_fibra = 'Ocupada') AS occupied_sites,
             count(*) FILTER (estado_fibra = 'Disponible') AS available_sites
      FROM site_availability WHERE idavba IS NOT NULL GROUP BY idavba)
LEFT JOIN (SELECT idavba, count(DISTINCT rut) AS waiting
           FROM prospect_sites p JOIN site_availability USING (address_id, unit_id)
           WHERE p.estado_fibra = 'Disponible' GROUP BY idavba) USING (idavba)
LEFT JOIN (SELECT identificador, max(fecha_liberacion) AS fecha_liberacion,
                  min(semanas_liberacion) AS semanas_liberacion
           FROM project_status GROUP BY identificador) ON identificador = idavba
