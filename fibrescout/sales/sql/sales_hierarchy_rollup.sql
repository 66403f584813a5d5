-- uses: prospect_sites, sales_portfolio
SELECT (5 - bit_count(grouping(gerente, subgerente, jefe, supervisor, ejecutivo)))::INTEGER AS depth,
       gerente, subgerente, jefe, supervisor, ejecutivo, count(DISTINCT rut) AS companies,
       count(DISTINCT (address_id, unit_id)) AS sites,
       count(DISTINCT (address_id, unit_id)) FILTER (estado_fibra = 'Disponible') AS available_sites
FROM prospect_sites
LEFT JOIN sales_portfolio USING (rut)
GROUP BY ROLLUP (gerente, subgerente, jefe, supervisor, ejecutivo)
HAVING companies > 0
