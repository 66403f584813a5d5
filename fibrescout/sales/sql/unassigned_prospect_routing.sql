-- uses: prospect_sites, sales_portfolio
WITH spellings AS (
    SELECT written, nullif(regexp_replace(trim(translate(written, 'abcdefghijklmnopqrstuvwxyzáéíóúüñÁÉÍÓÚÜÑ',
                                                                  'ABCDEFGHIJKLMNOPQRSTUVWXYZAEIOUUNAEIOUUN'), ' '),
                                          ' +', ' ', 'g'), '') AS folded
    FROM (SELECT comuna AS written FROM prospect_sites UNION SELECT ejecutivo FROM sales_portfolio)),
accounts AS (FROM sales_portfolio JOIN spellings ON written = ejecutivo WHERE folded <> 'MESA COMPARTIDA'),
presence AS (SELECT rut, folded AS comuna FROM prospect_sites LEFT JOIN spellings ON written = comuna)
SELECT rut, comuna, ejecutivo, district_accounts
FROM (FROM presence ANTI JOIN accounts USING (rut))
LEFT JOIN (SELECT comuna, ejecutivo, count(DISTINCT rut) AS district_accounts
           FROM presence JOIN accounts USING (rut) GROUP BY comuna, ejecutivo) USING (comuna)
QUALIFY 1 = row_number() OVER (PARTITION BY rut ORDER BY district_accounts DESC, ejecutivo, comuna)
