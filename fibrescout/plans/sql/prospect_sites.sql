-- uses: company_sites, target_companies, site_availability
SELECT rut, address_id, unit_id, segmento, estado_fibra, vacancia, comuna
FROM company_sites
JOIN target_companies USING (rut)
JOIN site_availability USING (address_id, unit_id)
