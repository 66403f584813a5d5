SELECT right('0000000000' || cnt_identification_doc_number, 10) AS rut, service_id AS line, min(load_date) AS sale_date
FROM line_subscriptions
WHERE valid_ind = 1 AND service_id <> '' AND cnt_identification_doc_number IS NOT NULL
GROUP BY 1, 2
