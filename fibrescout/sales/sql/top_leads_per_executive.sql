-- uses: prospect_sites, current_holdings, sales_portfolio
WITH leads AS (
    SELECT rut, count(*) AS available_sites,
           (SELECT coalesce(max(list_sum([n FOR n IN [voz, bam, m2m, stb, adsl, fo, tv] IF n > 0])), 0)::BIGINT
            FROM current_holdings h WHERE h.rut = p.rut) AS products
    FROM prospect_sites p
    WHERE estado_fibra = 'Disponible'
    GROUP BY rut)
SELECT ejecutivo,
       (row_number() OVER (PARTITION BY ejecutivo ORDER BY available_sites DESC, products DESC, rut))::INTEGER
           AS lead_rank,
       rut, available_sites, products
FROM leads
JOIN (SELECT DISTINCT rut, ejecutivo FROM sales_portfolio WHERE ejecutivo <> '') USING (rut)
QUALIFY lead_rank <= 10
