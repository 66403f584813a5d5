WITH selected AS (
    SELECT 'fibre_inventory' AS source, count(*) AS row_count, max(load_date) AS newest FROM fibre_inventory
    WHERE load_date = (SELECT max(load_date) FROM fibre_inventory)
    UNION ALL
    SELECT 'line_subscriptions', count(*), max(load_date) FROM line_subscriptions
    WHERE load_date >= (SELECT date_trunc('month', max(load_date)) FROM line_subscriptions)
    UNION ALL
    SELECT 'product_holdings', count(*), max(load_date) FROM product_holdings
    WHERE load_date >= (SELECT date_trunc('month', max(load_date)) FROM product_holdings)
    UNION ALL
    SELECT 'rival_coverage', count(*), max(load_date) FROM rival_coverage
    WHERE date_trunc('month', load_date) = DATE '2024-06-01'
    UNION ALL
    SELECT 'company_segments', count(*), max(load_date) FROM company_segments
    WHERE date_trunc('month', load_date) = DATE '2024-06-01'
    UNION ALL SELECT 'address_registry', count(*), NULL FROM address_registry
    UNION ALL SELECT 'rollout_projects', count(*), NULL FROM rollout_projects
    UNION ALL SELECT 'legal_names', count(*), NULL FROM legal_names
    UNION ALL SELECT 'account_portfolio', count(*), NULL FROM account_portfolio)
SELECT source,
       CASE WHEN source = 'fibre_inventory' THEN strftime(newest, '%Y%m%d')
            ELSE strftime(newest, 'year=%Y/month=%m') END AS slice,
       row_count, (DATE '2024-06-15' - newest)::INTEGER AS age_days
FROM selected
