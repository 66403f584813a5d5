-- The lines that the churn model scores, and what became of them.
WITH active AS (
    SELECT DISTINCT service_id AS line, age
    FROM (SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', load_date) DESC) AS age
          FROM line_subscriptions)
    WHERE service_id <> '' AND valid_ind = 1)
SELECT line, (line NOT IN (SELECT line FROM active WHERE age = 1))::INTEGER AS label
FROM active
WHERE age = 2
