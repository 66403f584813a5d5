WITH ports AS (
    SELECT osp_areatel AS line, count(*) AS on_ports
    FROM fibre_inventory
    WHERE osp_areatel <> '' AND load_date = (SELECT max(load_date) FROM fibre_inventory)
    GROUP BY line),
billing AS (
    SELECT service_id AS line, count(*) FILTER (valid_ind = 1) AS in_force, count(*) AS billed
    FROM line_subscriptions
    WHERE service_id <> '' AND load_date >= (SELECT date_trunc('month', max(load_date)) FROM line_subscriptions)
    GROUP BY line)
SELECT line, coalesce(on_ports, 0) AS inventory_rows, coalesce(in_force, 0) AS valid_rows,
       coalesce(billed - in_force, 0) AS other_rows,
       CASE WHEN inventory_rows = 0 THEN 'no_port' WHEN valid_rows > 0 THEN 'matched'
            WHEN other_rows > 0 THEN 'closed' ELSE 'unbilled' END AS status
FROM ports FULL JOIN billing USING (line)
WHERE on_ports > 0 OR in_force > 0
