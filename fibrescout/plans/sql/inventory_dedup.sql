-- uses: inventory_typed
SELECT *
FROM inventory_typed
WHERE areatel_contratado IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY areatel_contratado,
                 CASE WHEN areatel_contratado = '' THEN id_direccion_xygo::TEXT || id_dependencia_xygo::TEXT END
    ORDER BY calle, altura, complemento, depto, idavba, latitud, longitud, comuna, oc,
             id_direccion_xygo, id_dependencia_xygo, vacancia)
