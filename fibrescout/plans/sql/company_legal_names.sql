SELECT DISTINCT rut10 AS rut, razon_social FROM legal_names
