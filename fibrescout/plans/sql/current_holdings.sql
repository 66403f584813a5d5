-- The rows of the newest month of holdings, under the product names.
SELECT right('0000000000' || rut_cliente, 10) AS rut,
       pq_voz AS voz, pq_bam AS bam, pq_m2m AS m2m, pq_stb AS stb, pq_baf AS adsl, pq_fo AS fo, pq_tv AS tv
FROM product_holdings
WHERE load_date >= (SELECT date_trunc('month', max(load_date)) FROM product_holdings)
