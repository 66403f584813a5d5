WITH final_rows AS (
    SELECT right('0000000000' || rut_cliente, 10) AS rut, date_trunc('month', load_date)::DATE AS load_month, *
    FROM product_holdings
    WHERE rut_cliente IS NOT NULL
    QUALIFY load_date = max(load_date) OVER (PARTITION BY rut, load_month)),
counts AS (
    SELECT rut, load_month, product, greatest(max(amount), 0) AS held
    FROM (SELECT rut, load_month, unnest(['voz', 'bam', 'm2m', 'stb', 'adsl', 'fo', 'tv']) AS product,
                 unnest([pq_voz, pq_bam, pq_m2m, pq_stb, pq_baf, pq_fo, pq_tv]) AS amount
          FROM final_rows)
    GROUP BY rut, load_month, product)
SELECT rut, product, load_month, lag(load_month) OVER months AS previous_month,
       lag(held) OVER months AS held_before, held AS held_after
FROM counts
WINDOW months AS (PARTITION BY rut, product ORDER BY load_month)
QUALIFY held_before <> held_after
