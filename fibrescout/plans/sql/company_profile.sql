-- uses: current_segments, current_holdings, sales_portfolio
SELECT DISTINCT rut,
       try_cast(regexp_extract(left(rut, 9), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)::TEXT
           || '-' || right(rut, 1) AS rutdv,
       segmento, razon_social, voz, bam, m2m, stb, adsl, fo, tv, gerente, subgerente, jefe, supervisor, ejecutivo
FROM current_segments
LEFT JOIN legal_names ON rut = rut10
LEFT JOIN current_holdings USING (rut)
LEFT JOIN sales_portfolio USING (rut)
WHERE rut IS NOT NULL AND segmento IN ('MEDIANA', 'PEQUEÑA', 'MICRO')
