WITH steps AS (
    SELECT later, lag(later) OVER (ORDER BY later) AS earlier
    FROM (SELECT DISTINCT date_trunc('month', load_date)::DATE AS later FROM line_subscriptions)
    QUALIFY earlier IS NOT NULL),
active AS (
    SELECT service_id, date_trunc('month', load_date)::DATE AS loaded, min(customer_sub_type_desc) AS segment
    FROM line_subscriptions
    WHERE service_id <> '' AND valid_ind = 1
    GROUP BY service_id, loaded)
SELECT later AS load_month, CASE WHEN b.loaded IS NULL THEN a.segment ELSE b.segment END AS segmento_contratado,
       count(b.loaded) AS opening_lines, count(*) FILTER (a.loaded IS NULL) AS lost_lines,
       count(*) FILTER (b.loaded IS NULL) AS gained_lines, lost_lines / nullif(opening_lines, 0) AS churn_rate
FROM (FROM active JOIN steps ON loaded = earlier) b
FULL JOIN (FROM active JOIN steps ON loaded = later) a USING (later, service_id)
GROUP BY 1, 2
