-- uses: past_footprints
SELECT year, month, day, segmento, count(*) AS row_count, count(DISTINCT rut) AS companies,
       count(DISTINCT (id_direccion_xygo, id_dependencia_xygo)) AS sites,
       count(DISTINCT rut) FILTER (mes_gratis = 1) AS free_month_companies
FROM past_footprints
WHERE fecha_proceso IN (DATE '2024-05-15', DATE '2024-06-15')
GROUP BY year, month, day, segmento
