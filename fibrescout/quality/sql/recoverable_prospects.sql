-- uses: tax_id_validation, typed_registry, current_segments, target_companies, site_availability
WITH repairs AS (SELECT DISTINCT raw_id, clean_rut FROM tax_id_validation WHERE clean_rut IS NOT NULL),
classes AS (
    SELECT clean_rut,
           min(CASE WHEN regexp_full_match(segmento, '(?i) *mediana *') THEN 'MEDIANA'
                    WHEN regexp_full_match(segmento, '(?i) *peque(ñ|n\x{303}?)a *') THEN 'PEQUEÑA'
                    WHEN regexp_full_match(segmento, '(?i) *micro *') THEN 'MICRO' END) AS segmento
    FROM current_segments JOIN repairs ON raw_id = rut
    GROUP BY clean_rut),
missed AS (
    SELECT clean_rut, address_id, unit_id FROM typed_registry JOIN repairs ON raw_id = rut_cliente
    EXCEPT
    SELECT clean_rut, address_id, unit_id
    FROM typed_registry JOIN repairs ON raw_id = rut_cliente JOIN target_companies USING (rut))
SELECT clean_rut AS rut, address_id, unit_id, segmento, estado_fibra
FROM missed
JOIN classes USING (clean_rut)
JOIN site_availability USING (address_id, unit_id)
WHERE segmento IS NOT NULL
