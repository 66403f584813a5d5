-- uses: first_billed, keyed_calls
SELECT s.rut, line, sale_date, call_id, call_date, campaign
FROM first_billed s
LEFT JOIN keyed_calls c
       ON c.rut = s.rut AND sale_date - call_date BETWEEN 0 AND 60 AND outcome IN ('INTERESADO', 'VOLVER A LLAMAR')
WHERE date_trunc('month', sale_date) > (SELECT date_trunc('month', min(load_date)) FROM line_subscriptions)
QUALIFY 1 = row_number() OVER (PARTITION BY s.rut, line ORDER BY call_date DESC, call_id DESC, campaign)
