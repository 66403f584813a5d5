-- The sites that the uptake model scores, and what became of them.
-- uses: site_states_by_load
WITH sites AS (
    FROM site_states_by_load
    JOIN (SELECT load_date, row_number() OVER (ORDER BY load_date DESC) AS age
          FROM fibre_inventory GROUP BY load_date) USING (load_date))
SELECT address_id, unit_id, (connected.age IS NOT NULL)::INTEGER AS label
FROM (FROM sites WHERE age = 2 AND line_count = 0) vacant
LEFT JOIN (FROM sites WHERE age = 1 AND line_count > 0) connected USING (address_id, unit_id)
