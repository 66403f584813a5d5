-- uses: prospect_sites, current_holdings
SELECT rut, segmento, adsl, stb, count(*) OVER (PARTITION BY rut) AS available_sites, address_id, unit_id
FROM prospect_sites
JOIN (SELECT rut, greatest(max(adsl), 0) AS adsl, greatest(max(stb), 0) AS stb, greatest(max(fo), 0) AS fo
      FROM current_holdings GROUP BY rut) USING (rut)
WHERE estado_fibra = 'Disponible' AND adsl > 0 AND fo = 0
QUALIFY 1 = row_number() OVER (PARTITION BY rut ORDER BY vacancia DESC, address_id, unit_id)
