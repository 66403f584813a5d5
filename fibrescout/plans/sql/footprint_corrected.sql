-- uses: inventory_typed, subscription_rollup, competitor_flags, project_status
-- uses: address_companies, company_profile
WITH ports AS (
    SELECT *
    FROM inventory_typed
    WHERE areatel_contratado IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY areatel_contratado,
                     CASE WHEN areatel_contratado = '' THEN id_direccion_xygo END,
                     CASE WHEN areatel_contratado = '' THEN id_dependencia_xygo END
        ORDER BY calle, altura, complemento, depto, idavba, latitud, longitud, comuna, oc,
                 id_direccion_xygo, id_dependencia_xygo, vacancia))
SELECT DISTINCT c.rut, c.rutdv, segmento, razon_social, voz, bam, m2m, stb, adsl, fo, tv,
       calle, altura, complemento, depto, comuna, oc, latitud, longitud, idavba, estado_despliegue,
       semanas_liberacion, fecha_liberacion,
       CASE WHEN areatel_contratado <> '' THEN 'Ocupada' WHEN vacancia > 0 THEN 'Disponible'
            WHEN vacancia = 0 THEN 'Sin Vacancia' WHEN vacancia IS NULL THEN 'No Disponible' END AS estado_fibra,
       vacancia, areatel_contratado, productos_contratados, velocidad_contratada, rut_contratado,
       segmento_contratado, id_direccion_xygo, id_dependencia_xygo, competencia, claro, entel, gtd, mundo,
       telsur, vtr, wom, coalesce(mes_gratis, 0) AS mes_gratis, gerente, subgerente, jefe, supervisor, ejecutivo,
       1 AS direccion_comercial, DATE '2024-06-15' AS fecha_proceso
FROM ports
LEFT JOIN subscription_rollup ON service_id = areatel_contratado
LEFT JOIN competitor_flags r ON r.id_direccion = id_direccion_xygo
LEFT JOIN project_status ON identificador = idavba
JOIN address_companies a ON address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo
JOIN company_profile c ON c.rut = a.rut
