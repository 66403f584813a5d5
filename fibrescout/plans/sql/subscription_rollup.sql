SELECT service_id, cnt_identification_doc_number AS rut_contratado,
       customer_sub_type_desc AS segmento_contratado,
       concat('[', string_agg(DISTINCT main_product_family, ', ' ORDER BY main_product_family), ']')
           AS productos_contratados,
       concat('[', string_agg(DISTINCT pba_dw_speed, ', ' ORDER BY pba_dw_speed), ']') AS velocidad_contratada
FROM line_subscriptions
WHERE valid_ind = 1 AND load_date >= (SELECT date_trunc('month', max(load_date)) FROM line_subscriptions)
GROUP BY 1, 2, 3
