-- The located registry rows at addresses that the network does not pass.
-- uses: typed_registry, site_availability
SELECT rut, address_id, latitude, longitude
FROM typed_registry ANTI JOIN site_availability USING (address_id)
WHERE address_id IS NOT NULL AND latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
