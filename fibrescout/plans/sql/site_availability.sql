-- uses: site_states_by_load
SELECT * EXCLUDE (load_date)
FROM site_states_by_load
WHERE load_date = (SELECT max(load_date) FROM fibre_inventory)
