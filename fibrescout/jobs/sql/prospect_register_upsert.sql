-- uses: footprint_backfill
SELECT rut, id_direccion_xygo, id_dependencia_xygo, min(fecha_proceso) AS first_seen,
       max(fecha_proceso) AS last_seen, count(DISTINCT fecha_proceso)::INTEGER AS runs,
       first(segmento ORDER BY fecha_proceso DESC, segmento) AS segmento,
       first(mes_gratis ORDER BY fecha_proceso DESC, mes_gratis DESC) AS mes_gratis,
       max(fecha_proceso) = DATE '2024-06-15' AS active
FROM footprint_backfill
GROUP BY rut, id_direccion_xygo, id_dependencia_xygo
