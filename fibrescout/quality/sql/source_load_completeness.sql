WITH loads AS (
    SELECT 'fibre_inventory' AS source, load_date AS period, count(*) AS row_count,
           count(DISTINCT whole_row) AS distinct_rows
    FROM fibre_inventory whole_row GROUP BY 2
    UNION ALL
    SELECT 'line_subscriptions', date_trunc('month', load_date)::DATE, count(*), count(DISTINCT whole_row)
    FROM line_subscriptions whole_row GROUP BY 2
    UNION ALL
    SELECT 'rival_coverage', date_trunc('month', load_date)::DATE, count(*), count(DISTINCT whole_row)
    FROM rival_coverage whole_row GROUP BY 2
    UNION ALL
    SELECT 'company_segments', date_trunc('month', load_date)::DATE, count(*), count(DISTINCT whole_row)
    FROM company_segments whole_row GROUP BY 2
    UNION ALL
    SELECT 'product_holdings', date_trunc('month', load_date)::DATE, count(*), count(DISTINCT whole_row)
    FROM product_holdings whole_row GROUP BY 2)
SELECT *, coalesce(size_ratio < 0.5, false) AS suspect
FROM (SELECT *, distinct_rows / lag(distinct_rows) OVER (PARTITION BY source ORDER BY period) AS size_ratio
      FROM loads)
