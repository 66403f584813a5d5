-- uses: prospect_sites, current_rivals
SELECT rut, address_id, unit_id, segmento, estado_fibra,
       (address_id IN (SELECT address_id FROM current_rivals WHERE rival IN ('entel', 'mundo', 'wom')))::INTEGER
           AS mes_gratis
FROM prospect_sites
