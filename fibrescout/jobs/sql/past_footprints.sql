-- The prospect table of each date that a named query runs, from the loads that existed then.
-- uses: typed_inventory_loads, project_status, address_companies, sales_portfolio
WITH runs AS (
    SELECT run,
           (SELECT max(load_date) FROM fibre_inventory WHERE load_date <= run) AS snapshot,
           (SELECT date_trunc('month', max(load_date)) FROM line_subscriptions WHERE load_date <= run)
               AS billing_month,
           (SELECT date_trunc('month', max(load_date)) FROM product_holdings WHERE load_date <= run)
               AS holdings_month
    FROM (VALUES (DATE '2024-04-15'), (DATE '2024-05-15'), (DATE '2024-06-03'), (DATE '2024-06-11'),
                 (DATE '2024-06-14'), (DATE '2024-06-15'), (DATE '2024-07-15')) dates(run)),
ports AS (
    SELECT *
    FROM typed_inventory_loads JOIN runs ON load_date = snapshot
    WHERE osp_areatel IS NOT NULL AND billing_month IS NOT NULL AND holdings_month IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run, osp_areatel, CASE WHEN osp_areatel = '' THEN address_id::TEXT || unit_id::TEXT END
        ORDER BY osp_calle, osp_altura, osp_cpn, osp_depto, idavba, latitud, longitud, comuna_xygo,
                 osp_planta_gl, address_id, unit_id, osp_eqpt_disponibles)),
billing AS (
    SELECT run, service_id, cnt_identification_doc_number AS rut_contratado,
           customer_sub_type_desc AS segmento_contratado,
           concat('[', string_agg(DISTINCT main_product_family, ', ' ORDER BY main_product_family), ']')
               AS productos_contratados,
           concat('[', string_agg(DISTINCT pba_dw_speed, ', ' ORDER BY pba_dw_speed), ']') AS velocidad_contratada
    FROM line_subscriptions JOIN runs ON load_date BETWEEN billing_month AND run
    WHERE valid_ind = 1
    GROUP BY 1, 2, 3, 4),
rivals AS (
    SELECT run, id_direccion, ind_competencia AS competencia, coalesce(ind_claro, 0) AS claro,
           coalesce(ind_entel, 0) AS entel, coalesce(ind_gtd, 0) AS gtd, coalesce(ind_mundopacifico, 0) AS mundo,
           coalesce(ind_telsur, 0) AS telsur, coalesce(ind_vtr, 0) AS vtr, coalesce(ind_wom, 0) AS wom
    FROM rival_coverage JOIN runs ON load_date BETWEEN date_trunc('month', run) AND run)
SELECT DISTINCT a.rut, rutdv, segmento_propuesto AS segmento, razon_social, pq_voz AS voz, pq_bam AS bam,
       pq_m2m AS m2m, pq_stb AS stb, pq_baf AS adsl, pq_fo AS fo, pq_tv AS tv, osp_calle AS calle,
       osp_altura AS altura, osp_cpn AS complemento, osp_depto AS depto, comuna_xygo AS comuna,
       osp_planta_gl AS oc, latitud, longitud, idavba, estado_despliegue,
       ceil((p.run - fecha_liberacion) / 7)::INTEGER AS semanas_liberacion, fecha_liberacion,
       'Ocupada' AS estado_fibra, osp_eqpt_disponibles AS vacancia, osp_areatel AS areatel_contratado,
       productos_contratados, velocidad_contratada, rut_contratado, segmento_contratado,
       p.address_id AS id_direccion_xygo, p.unit_id AS id_dependencia_xygo,
       competencia, claro, entel, gtd, mundo, telsur, vtr, wom,
       CASE WHEN entel <> 0 OR mundo <> 0 OR wom <> 0 THEN 1 ELSE 0 END AS mes_gratis,
       gerente, subgerente, jefe, supervisor, ejecutivo, 1 AS direccion_comercial, p.run AS fecha_proceso,
       strftime(p.run, '%Y') AS year, strftime(p.run, '%m') AS month, strftime(p.run, '%d') AS day
FROM ports p
JOIN address_companies a ON a.address_id = p.address_id AND a.unit_id = p.unit_id
JOIN company_segments s ON s.rut10 = a.rut AND s.load_date BETWEEN date_trunc('month', p.run) AND p.run
LEFT JOIN billing b ON b.run = p.run AND service_id = osp_areatel
LEFT JOIN rivals r ON r.run = p.run AND r.id_direccion = p.address_id
LEFT JOIN project_status ON identificador = idavba
LEFT JOIN legal_names n ON n.rut10 = a.rut
LEFT JOIN sales_portfolio f ON f.rut = a.rut
LEFT JOIN product_holdings h
       ON right('0000000000' || h.rut_cliente, 10) = a.rut AND h.load_date BETWEEN holdings_month AND p.run
WHERE segmento_propuesto IN ('MEDIANA', 'PEQUEÑA', 'MICRO') AND p.run IN (SELECT run FROM rivals)
