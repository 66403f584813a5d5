-- DuckDB counts edits in bytes, so this holds for streets that are plain ASCII once folded.
-- uses: typed_registry, inventory_typed
WITH written AS (
    SELECT DISTINCT NULL AS id, nombre_comuna, nombre_calle, numero_municipal
    FROM typed_registry WHERE address_id IS NULL
    UNION ALL
    SELECT DISTINCT id_direccion_xygo, comuna, calle, altura
    FROM inventory_typed WHERE id_direccion_xygo IS NOT NULL),
folded AS (
    SELECT *, [nullif(regexp_replace(trim(translate(part, 'abcdefghijklmnopqrstuvwxyzáéíóúüñÁÉÍÓÚÜÑ',
                                                          'ABCDEFGHIJKLMNOPQRSTUVWXYZAEIOUUNAEIOUUN'), ' '),
                                     ' +', ' ', 'g'), '')
               FOR part IN [nombre_comuna, nombre_calle, numero_municipal]] AS parts
    FROM written),
pairs AS (
    SELECT s.nombre_comuna, s.nombre_calle, s.numero_municipal, k.id, levenshtein(s.parts[2], k.parts[2]) AS edits
    FROM (FROM folded WHERE id IS NULL) s
    LEFT JOIN (FROM folded WHERE id IS NOT NULL) k ON s.parts[1] = k.parts[1] AND s.parts[3] = k.parts[3])
SELECT nombre_comuna, nombre_calle, numero_municipal,
       first(id ORDER BY edits, id) FILTER (edits <= 2) AS address_id,
       (min(edits) FILTER (edits <= 2))::INTEGER AS edit_distance,
       count(DISTINCT id) FILTER (edits <= 2) AS candidates
FROM pairs
GROUP BY nombre_comuna, nombre_calle, numero_municipal
