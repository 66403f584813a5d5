-- Every seeker is compared with every offer, by the haversine formula.
-- uses: unserved_entries, inventory_typed, site_availability
WITH seekers AS (
    SELECT address_id, radians(latitude) AS north, radians(longitude) AS east
    FROM unserved_entries
    QUALIFY 1 = row_number() OVER (PARTITION BY address_id ORDER BY latitude, longitude)),
offers AS (
    SELECT id_direccion_xygo AS nearest_address_id, radians(latitud) AS north, radians(longitud) AS east
    FROM inventory_typed
    WHERE latitud <> 0 AND longitud <> 0 AND abs(latitud) <= 90 AND abs(longitud) <= 180
      AND id_direccion_xygo IN (SELECT address_id FROM site_availability WHERE estado_fibra = 'Disponible')
    QUALIFY 1 = row_number() OVER (PARTITION BY id_direccion_xygo ORDER BY latitud, longitud)),
closest AS (
    SELECT address_id, nearest_address_id,
           round(2 * 6371000 * asin(least(1, sqrt(sin((o.north - s.north) / 2) ** 2
                 + cos(s.north) * cos(o.north) * sin((o.east - s.east) / 2) ** 2))), 3) AS distance_m
    FROM seekers s, offers o
    WHERE distance_m <= 200
    QUALIFY 1 = row_number() OVER (PARTITION BY address_id ORDER BY distance_m, nearest_address_id))
SELECT address_id, nearest_address_id, distance_m
FROM seekers LEFT JOIN closest USING (address_id)
