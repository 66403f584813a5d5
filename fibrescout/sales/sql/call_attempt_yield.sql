-- uses: keyed_calls, sale_attribution, target_companies
WITH days AS (
    SELECT rut, call_date, bool_or(outcome IN ('INTERESADO', 'VOLVER A LLAMAR', 'RECHAZA', 'NO LLAMAR')) AS answered,
           call_date - lag(call_date) OVER (PARTITION BY rut ORDER BY call_date) AS gap
    FROM keyed_calls WHERE rut IS NOT NULL AND call_date IS NOT NULL GROUP BY rut, call_date
), series AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY rut ORDER BY call_date) AS rests FROM days
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY rut, rests ORDER BY call_date)::INT AS attempt FROM series
)
SELECT segmento, attempt, count(*) AS attempts, count(*) FILTER (answered) AS reached, count(credited) AS sold,
       avg(gap) FILTER (attempt > 1) AS mean_pause, reached / attempts AS reach_rate, sold / attempts AS sale_rate
FROM numbered
LEFT JOIN (SELECT DISTINCT rut, call_date, true AS credited FROM sale_attribution) USING (rut, call_date)
LEFT JOIN target_companies USING (rut)
GROUP BY segmento, attempt
