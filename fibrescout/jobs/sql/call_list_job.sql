-- uses: target_companies, free_month_campaign, copper_migration_leads, top_leads_per_executive, keyed_calls
WITH calls AS (FROM keyed_calls WHERE call_date IS NULL OR call_date <= DATE '2024-06-15'),
leads AS (
    SELECT rut, segmento, rut IN (SELECT rut FROM free_month_campaign) AS free_month,
           rut IN (SELECT rut FROM copper_migration_leads) AS copper_migration,
           (SELECT min(lead_rank) FROM top_leads_per_executive t WHERE t.rut = c.rut) AS best_rank,
           (SELECT max(call_date) FROM calls WHERE calls.rut = c.rut) AS last_call
    FROM target_companies c)
SELECT *, CASE WHEN rut IN (SELECT rut FROM calls WHERE outcome = 'NO LLAMAR') THEN 'opted_out'
               WHEN last_call >= DATE '2024-06-01' THEN 'resting' ELSE 'call' END AS status
FROM leads
WHERE free_month OR copper_migration OR best_rank IS NOT NULL
