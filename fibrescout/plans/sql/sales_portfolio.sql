SELECT right('0000000000' || rut_hija, 10) AS rut, nombre_gerente_comercial AS gerente,
       nombre_subgerente_am AS subgerente, nombre_jefe_comercial_am AS jefe,
       nombre_supervisor_am AS supervisor, nombre_am AS ejecutivo
FROM account_portfolio
