-- uses: target_segment_filter, company_legal_names
SELECT DISTINCT * FROM target_segment_filter LEFT JOIN company_legal_names USING (rut)
