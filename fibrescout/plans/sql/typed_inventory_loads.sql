-- Every row of every snapshot, with its ids and coordinates read as numbers.
SELECT *,
       try_cast(regexp_extract(id_direccion_xygo, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS address_id,
       try_cast(regexp_extract(id_dependencia_xygo, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS unit_id,
       try_cast(regexp_extract(osp_idavba, '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS idavba,
       try_cast(regexp_extract(osp_lat, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                AS DECIMAL(24, 20)) AS latitud,
       try_cast(regexp_extract(osp_lon, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                AS DECIMAL(24, 20)) AS longitud
FROM fibre_inventory
