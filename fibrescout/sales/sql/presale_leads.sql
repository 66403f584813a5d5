-- uses: prospect_sites, site_availability, project_status
SELECT rut, segmento, idavba, fecha_liberacion, (fecha_liberacion - DATE '2024-06-15')::INTEGER AS days_left,
       count(*) AS sites
FROM prospect_sites
JOIN site_availability USING (address_id, unit_id)
JOIN (SELECT identificador, max(fecha_liberacion) AS fecha_liberacion FROM project_status GROUP BY identificador)
  ON identificador = idavba
WHERE line_count = 0 AND days_left BETWEEN 1 AND 90
GROUP BY rut, segmento, idavba, fecha_liberacion
