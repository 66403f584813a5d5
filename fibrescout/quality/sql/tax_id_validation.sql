WITH ids AS (
    SELECT 'address_registry' AS source, rut_cliente AS raw_id, right('0000000000' || rut_cliente, 10) AS joined_as
    FROM address_registry
    UNION ALL SELECT 'product_holdings', rut_cliente, right('0000000000' || rut_cliente, 10) FROM product_holdings
    UNION ALL SELECT 'account_portfolio', rut_hija, right('0000000000' || rut_hija, 10) FROM account_portfolio
    UNION ALL SELECT 'company_segments', rut10, rut10 FROM company_segments
    UNION ALL SELECT 'legal_names', rut10, rut10 FROM legal_names),
cleaned AS (
    SELECT source, raw_id, joined_as, count(*) AS row_count,
           ltrim(replace(regexp_replace(raw_id, '[. -]', '', 'g'), 'k', 'K'), '0') AS bare
    FROM ids
    WHERE raw_id IS NOT NULL
    GROUP BY source, raw_id, joined_as),
summed AS (
    SELECT *, list_sum([try_cast(reverse(bare)[place + 2] AS INTEGER) * (2 + place % 6)
                        FOR place IN range(length(bare) - 1)]) AS total
    FROM cleaned)
SELECT source, raw_id, row_count,
       CASE WHEN NOT regexp_full_match(bare, '[0-9]{1,9}[0-9K]') THEN 'malformed'
            WHEN replace(((11 - total % 11) % 11)::TEXT, '10', 'K') <> right(bare, 1) THEN 'bad_check'
            WHEN lpad(bare, 10, '0') = joined_as THEN 'ok' ELSE 'repairable' END AS status,
       CASE WHEN status IN ('ok', 'repairable') THEN lpad(bare, 10, '0') END AS clean_rut
FROM summed
