-- uses: typed_registry
SELECT DISTINCT rut,
       trim(id_direccion, ' ') || '|' || trim(id_dependencia, ' ') AS llave2,
       llave2 || '|' || trim(rut_cliente, ' ') AS llave,
       nombre_calle || numero_municipal || numero_dependencia || nombre_comuna AS concatena
FROM typed_registry
