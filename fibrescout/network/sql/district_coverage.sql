-- uses: typed_registry, target_companies, site_availability
SELECT (3 - bit_count(grouping(region, provincia, comuna)))::INTEGER AS depth, region, provincia, comuna,
       count(DISTINCT rut) AS companies, count(DISTINCT rut) FILTER (covered) AS covered_companies,
       covered_companies / companies AS covered_share
FROM (SELECT rut, upper(trim(nombre_region, ' ')) AS region, upper(trim(nombre_provincia, ' ')) AS provincia,
             upper(trim(nombre_comuna, ' ')) AS comuna, line_count IS NOT NULL AS covered
      FROM typed_registry
      JOIN target_companies USING (rut)
      LEFT JOIN site_availability USING (address_id, unit_id))
GROUP BY ROLLUP (region, provincia, comuna)
HAVING companies > 0
