-- Empty text comes back as null.
-- uses: footprint
SELECT * REPLACE (
    nullif(razon_social, '') AS razon_social, nullif(calle, '') AS calle, nullif(altura, '') AS altura,
    nullif(complemento, '') AS complemento, nullif(depto, '') AS depto, nullif(comuna, '') AS comuna,
    nullif(oc, '') AS oc, nullif(estado_despliegue, '') AS estado_despliegue,
    nullif(areatel_contratado, '') AS areatel_contratado, nullif(rut_contratado, '') AS rut_contratado,
    nullif(segmento_contratado, '') AS segmento_contratado, nullif(gerente, '') AS gerente,
    nullif(subgerente, '') AS subgerente, nullif(jefe, '') AS jefe, nullif(supervisor, '') AS supervisor,
    nullif(ejecutivo, '') AS ejecutivo)
FROM footprint
