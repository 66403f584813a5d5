-- uses: typed_registry
SELECT trim(id_direccion, ' ') AS id_direccion, trim(id_dependencia, ' ') AS id_dependencia,
       count(*) AS registry_rows, count(DISTINCT rut) AS companies
FROM typed_registry
GROUP BY 1, 2
