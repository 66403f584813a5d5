-- uses: current_rivals, site_availability
WITH passed AS (FROM current_rivals SEMI JOIN site_availability USING (address_id)),
names AS (SELECT unnest(['claro', 'entel', 'gtd', 'mundo', 'telsur', 'vtr', 'wom']) AS name)
SELECT *, shared_addresses / nullif(a_addresses + b_addresses - shared_addresses, 0) AS overlap
FROM (SELECT a.name AS rival_a, b.name AS rival_b,
             (SELECT count(*) FROM passed WHERE rival = a.name) AS a_addresses,
             (SELECT count(*) FROM passed WHERE rival = b.name) AS b_addresses,
             (SELECT count(*) FROM passed one JOIN passed other USING (address_id)
              WHERE one.rival = a.name AND other.rival = b.name) AS shared_addresses
      FROM names a JOIN names b ON a.name < b.name)
