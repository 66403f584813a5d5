SELECT * FROM fibre_inventory WHERE load_date = (SELECT max(load_date) FROM fibre_inventory)
