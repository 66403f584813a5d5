-- uses: current_holdings
WITH RECURSIVE owned AS (
    SELECT DISTINCT rut, product
    FROM current_holdings UNPIVOT (amount FOR product IN (voz, bam, m2m, stb, adsl, fo, tv))
    WHERE rut IS NOT NULL AND amount > 0),
owned_sets(rut, products) AS (
    SELECT rut, [product] FROM owned
    UNION ALL
    SELECT rut, list_append(products, product) FROM owned_sets JOIN owned USING (rut) WHERE product > products[-1]),
market AS (SELECT count(DISTINCT rut) AS n FROM current_holdings),
rules AS (
    SELECT products, product, count(*) AS companies
    FROM owned_sets JOIN owned USING (rut)
    WHERE NOT list_contains(products, product)
    GROUP BY products, product)
SELECT array_to_string(products, ',') AS held, product AS offer, companies,
       companies / with_set AS confidence, confidence / (with_offer / (SELECT n FROM market)) AS lift
FROM rules
JOIN (SELECT products, count(*) AS with_set FROM owned_sets GROUP BY products) USING (products)
JOIN (SELECT product, count(*) AS with_offer FROM owned GROUP BY product) USING (product)
WHERE companies * 100 >= (SELECT n FROM market) AND companies * 2 >= with_set
