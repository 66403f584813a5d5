-- uses: company_sites, current_holdings
WITH RECURSIVE tenants AS (SELECT * FROM company_sites WHERE rut <> '0000000000'),
reached(rut, hops, customer_rut) USING KEY (rut) AS (
    SELECT DISTINCT rut, 0, rut FROM tenants SEMI JOIN (FROM current_holdings WHERE fo > 0) USING (rut)
    UNION ALL
    SELECT there.rut, min(hops) + 1, min(customer_rut)
    FROM reached
    JOIN tenants here ON here.rut = reached.rut
    JOIN tenants there ON there.address_id = here.address_id AND there.unit_id = here.unit_id
    WHERE there.rut NOT IN (SELECT rut FROM recurring.reached)
    GROUP BY there.rut)
SELECT rut, hops, customer_rut
FROM (SELECT DISTINCT rut FROM tenants)
LEFT JOIN reached USING (rut)
