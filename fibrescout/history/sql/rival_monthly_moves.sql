-- uses: rival_sightings
SELECT id_direccion, rival, load_month, lag(load_month) OVER reports AS previous_month,
       CASE WHEN there THEN 'entered' ELSE 'left' END AS move
FROM (SELECT id_direccion, rival, load_month, bool_or(present) AS there FROM rival_sightings GROUP BY ALL)
WINDOW reports AS (PARTITION BY id_direccion, rival ORDER BY load_month)
QUALIFY there <> lag(there) OVER reports
