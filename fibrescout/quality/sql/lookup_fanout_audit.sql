-- uses: subscription_rollup, competitor_flags, project_status
-- uses: current_segments, sales_portfolio, current_holdings
SELECT lookup, join_key, count(*) AS variants
FROM (SELECT 'subscriptions' AS lookup, service_id AS join_key FROM subscription_rollup
      UNION ALL SELECT 'competitors', id_direccion::TEXT FROM competitor_flags
      UNION ALL SELECT 'projects', identificador::TEXT FROM (SELECT DISTINCT * FROM project_status)
      UNION ALL SELECT 'segments', rut FROM (SELECT DISTINCT * FROM current_segments)
      UNION ALL SELECT 'legal_names', rut10 FROM (SELECT DISTINCT rut10, razon_social FROM legal_names)
      UNION ALL SELECT 'portfolio', rut FROM (SELECT DISTINCT * FROM sales_portfolio)
      UNION ALL SELECT 'holdings', rut FROM (SELECT DISTINCT * FROM current_holdings))
WHERE join_key IS NOT NULL
GROUP BY lookup, join_key
HAVING variants >= 2
