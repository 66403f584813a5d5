-- uses: inventory_typed, inventory_dedup, address_companies
WITH registered AS (SELECT DISTINCT address_id, unit_id FROM address_companies),
lines AS (
    SELECT areatel_contratado, count(*) AS listed_rows,
           count(DISTINCT id_direccion_xygo || '|' || id_dependencia_xygo) AS sites,
           count(DISTINCT address_id || '|' || unit_id) AS registered_sites
    FROM inventory_typed
    LEFT JOIN registered ON address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo
    WHERE areatel_contratado <> ''
    GROUP BY areatel_contratado)
SELECT lines.*, id_direccion_xygo AS kept_address_id, id_dependencia_xygo AS kept_unit_id,
       registered_sites > 0 AND address_id IS NULL AS loses_company
FROM lines
JOIN inventory_dedup USING (areatel_contratado)
LEFT JOIN registered ON address_id = id_direccion_xygo AND unit_id = id_dependencia_xygo
WHERE sites >= 2
