SELECT rut10 AS rut, segmento_propuesto AS segmento
FROM company_segments
WHERE date_trunc('month', load_date) = DATE '2024-06-01'
