-- uses: inventory_typed
SELECT id_direccion_xygo, id_dependencia_xygo, areatel_contratado, vacancia,
       CASE WHEN areatel_contratado IS NOT NULL THEN 'Ocupada' ELSE capacity END AS estado_fibra,
       CASE WHEN areatel_contratado <> '' THEN 'Ocupada' ELSE capacity END AS estado_corregido
FROM (SELECT *, CASE WHEN vacancia > 0 THEN 'Disponible' WHEN vacancia = 0 THEN 'Sin Vacancia'
                     WHEN vacancia IS NULL THEN 'No Disponible' END AS capacity
      FROM inventory_typed)
