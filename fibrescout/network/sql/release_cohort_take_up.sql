-- uses: site_states_by_load, project_status
SELECT date_trunc('quarter', released)::DATE AS release_quarter, load_date, count(DISTINCT idavba) AS projects,
       count(*) AS sites, count(*) FILTER (line_count > 0) AS occupied_sites, occupied_sites / sites AS take_up
FROM site_states_by_load
JOIN (SELECT identificador, max(fecha_liberacion) AS released FROM project_status GROUP BY identificador)
  ON identificador = idavba AND released <= load_date
GROUP BY release_quarter, load_date
