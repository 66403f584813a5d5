-- uses: site_availability, prospect_sites
SELECT equipment_id, count(DISTINCT (address_id, unit_id)) AS sites,
       count(DISTINCT (address_id, unit_id)) FILTER (line_count = 0 AND rut IS NOT NULL) AS waiting_sites,
       count(DISTINCT rut) FILTER (line_count = 0) AS waiting_companies,
       greatest(max(s.vacancia), 0) AS free_ports, greatest(waiting_sites - free_ports, 0) AS shortfall
FROM site_availability s
LEFT JOIN prospect_sites USING (address_id, unit_id)
WHERE equipment_id IS NOT NULL
GROUP BY equipment_id
HAVING waiting_sites > 0
