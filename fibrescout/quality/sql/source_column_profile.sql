WITH all_rows AS (
    SELECT 'fibre_inventory' AS source, COLUMNS(*)::TEXT FROM fibre_inventory
    UNION ALL BY NAME SELECT 'address_registry' AS source, COLUMNS(*)::TEXT FROM address_registry
    UNION ALL BY NAME SELECT 'line_subscriptions' AS source, COLUMNS(*)::TEXT FROM line_subscriptions
    UNION ALL BY NAME SELECT 'rival_coverage' AS source, COLUMNS(*)::TEXT FROM rival_coverage
    UNION ALL BY NAME SELECT 'rollout_projects' AS source, COLUMNS(*)::TEXT FROM rollout_projects
    UNION ALL BY NAME SELECT 'company_segments' AS source, COLUMNS(*)::TEXT FROM company_segments
    UNION ALL BY NAME SELECT 'legal_names' AS source, COLUMNS(*)::TEXT FROM legal_names
    UNION ALL BY NAME SELECT 'account_portfolio' AS source, COLUMNS(*)::TEXT FROM account_portfolio
    UNION ALL BY NAME SELECT 'product_holdings' AS source, COLUMNS(*)::TEXT FROM product_holdings),
cells AS (
    FROM all_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE source)))),
declared AS (
    SELECT table_name AS source, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('fibre_inventory', 'address_registry', 'line_subscriptions', 'rival_coverage',
                         'rollout_projects', 'company_segments', 'legal_names', 'account_portfolio',
                         'product_holdings'))
SELECT source, column_name, count(cells.source) AS row_count, row_count - count(cell) AS null_rows,
       count(DISTINCT cell) AS distinct_values,
       CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS empty_rows,
       CASE WHEN is_text THEN count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') END AS padded_rows,
       CASE WHEN is_text THEN max(length(cell))::INTEGER END AS max_length
FROM declared
LEFT JOIN cells USING (source, column_name)
GROUP BY source, column_name, is_text
