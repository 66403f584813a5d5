-- Every company takes the least label among its neighbours until none changes.
-- uses: company_sites
WITH RECURSIVE tenants AS (SELECT * FROM company_sites WHERE rut <> '0000000000'),
labels(rut, cluster_rut) USING KEY (rut) AS (
    SELECT DISTINCT rut, rut FROM tenants
    UNION ALL
    SELECT there.rut, min(moved.cluster_rut)
    FROM labels moved
    JOIN tenants here ON here.rut = moved.rut
    JOIN tenants there ON there.address_id = here.address_id AND there.unit_id = here.unit_id
    JOIN recurring.labels known ON known.rut = there.rut
    WHERE moved.cluster_rut < known.cluster_rut
    GROUP BY there.rut)
SELECT rut, cluster_rut, cluster_companies, cluster_sites
FROM labels
JOIN (SELECT cluster_rut, count(DISTINCT rut) AS cluster_companies,
             count(DISTINCT (address_id, unit_id)) AS cluster_sites
      FROM labels JOIN tenants USING (rut) GROUP BY cluster_rut) USING (cluster_rut)
