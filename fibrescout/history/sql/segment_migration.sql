WITH steps AS (
    SELECT later, lag(later) OVER (ORDER BY later) AS earlier
    FROM (SELECT DISTINCT date_trunc('month', load_date)::DATE AS later FROM company_segments)
    QUALIFY earlier IS NOT NULL),
classes AS (
    SELECT rut10, date_trunc('month', load_date)::DATE AS loaded, min(segmento_propuesto) AS segment
    FROM company_segments
    WHERE rut10 IS NOT NULL AND segmento_propuesto IS NOT NULL
    GROUP BY rut10, loaded)
SELECT later AS load_month, b.segment AS segment_before, a.segment AS segment_after, count(*) AS companies,
       (coalesce(a.segment, '') IN ('MEDIANA', 'PEQUEÑA', 'MICRO'))::INTEGER
           - (coalesce(b.segment, '') IN ('MEDIANA', 'PEQUEÑA', 'MICRO'))::INTEGER AS target_change
FROM (FROM classes JOIN steps ON loaded = earlier) b
FULL JOIN (FROM classes JOIN steps ON loaded = later) a USING (later, rut10)
GROUP BY 1, 2, 3
