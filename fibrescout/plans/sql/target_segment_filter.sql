-- uses: current_segments
SELECT DISTINCT * FROM current_segments WHERE rut IS NOT NULL AND segmento IN ('MEDIANA', 'PEQUEÑA', 'MICRO')
