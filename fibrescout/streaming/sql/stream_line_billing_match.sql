SELECT DISTINCT osp_areatel AS line, i.load_date AS snapshot_date, s.load_date AS billing_date,
       (s.load_date - i.load_date)::INTEGER AS lag_days
FROM fibre_inventory i
JOIN line_subscriptions s ON service_id = osp_areatel
WHERE osp_areatel <> '' AND valid_ind = 1 AND abs(s.load_date - i.load_date) <= 14
