-- uses: typed_registry
SELECT DISTINCT rut, trim(id_direccion, ' ') AS id_direccion, trim(id_dependencia, ' ') AS id_dependencia,
       address_id, unit_id,
       try_cast(regexp_extract(left(rut, 9), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)::TEXT
           || '-' || right(rut, 1) AS rutdv
FROM typed_registry
