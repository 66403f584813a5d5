SELECT * FROM product_holdings WHERE load_date >= (SELECT date_trunc('month', max(load_date)) FROM product_holdings)
