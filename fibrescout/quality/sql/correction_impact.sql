-- uses: footprint, footprint_corrected
SELECT c.comuna, coalesce(published, 0) AS published_rows, coalesce(vacant, 0) AS mislabelled_rows,
       corrected - published_rows AS regained_rows, available_rows
FROM (SELECT comuna, count(*) AS corrected, count(*) FILTER (estado_fibra = 'Disponible') AS available_rows
      FROM footprint_corrected GROUP BY comuna) c
LEFT JOIN (SELECT comuna, count(*) AS published, count(*) FILTER (areatel_contratado = '') AS vacant
           FROM footprint GROUP BY comuna) p ON c.comuna IS NOT DISTINCT FROM p.comuna
