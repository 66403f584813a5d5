-- Every registry row, with its rut, and its ids and coordinates read as numbers.
SELECT *,
       right('0000000000' || rut_cliente, 10) AS rut,
       try_cast(regexp_extract(id_direccion, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS address_id,
       try_cast(regexp_extract(id_dependencia, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS INTEGER) AS unit_id,
       try_cast(regexp_extract(latitud, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                AS DECIMAL(24, 20)) AS latitude,
       try_cast(regexp_extract(longitud, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                AS DECIMAL(24, 20)) AS longitude
FROM address_registry
