SELECT * FROM company_segments WHERE date_trunc('month', load_date) = DATE '2024-06-01'
