-- uses: inventory_typed, inventory_dedup
SELECT *, count(*) OVER (PARTITION BY vacant_key) AS colliding_sites,
       EXISTS (FROM inventory_dedup
               WHERE areatel_contratado = '' AND id_direccion_xygo = address_id AND id_dependencia_xygo = unit_id)
           AS kept
FROM (SELECT DISTINCT id_direccion_xygo::TEXT || id_dependencia_xygo::TEXT AS vacant_key,
             id_direccion_xygo AS address_id, id_dependencia_xygo AS unit_id
      FROM inventory_typed
      WHERE areatel_contratado = '' AND vacant_key IS NOT NULL)
QUALIFY colliding_sites >= 2
