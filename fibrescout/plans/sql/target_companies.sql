-- uses: target_segment_filter
SELECT rut, min(segmento) AS segmento FROM target_segment_filter GROUP BY rut
