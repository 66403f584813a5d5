-- uses: footprint_backfill
WITH old_run AS (
    SELECT * EXCLUDE (fecha_proceso, semanas_liberacion, year, month, day)
    FROM footprint_backfill WHERE fecha_proceso = DATE '2024-05-15'),
new_run AS (
    SELECT * EXCLUDE (fecha_proceso, semanas_liberacion, year, month, day)
    FROM footprint_backfill WHERE fecha_proceso = DATE '2024-06-15')
SELECT rut, id_direccion_xygo, id_dependencia_xygo,
       CASE WHEN NOT bool_or(part = 'old') THEN 'added' WHEN NOT bool_or(part = 'new') THEN 'removed'
            ELSE 'changed' END AS change_type,
       count(*) FILTER (part = 'only new') AS rows_added, count(*) FILTER (part = 'only old') AS rows_removed
FROM (SELECT *, 'old' AS part FROM old_run
      UNION ALL SELECT *, 'new' FROM new_run
      UNION ALL SELECT *, 'only old' FROM (FROM old_run EXCEPT FROM new_run)
      UNION ALL SELECT *, 'only new' FROM (FROM new_run EXCEPT FROM old_run))
GROUP BY rut, id_direccion_xygo, id_dependencia_xygo
HAVING rows_added + rows_removed > 0
