-- uses: company_sites, current_segments
SELECT DISTINCT * FROM company_sites LEFT JOIN current_segments USING (rut)
