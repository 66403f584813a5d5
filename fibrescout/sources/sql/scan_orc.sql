SELECT * FROM address_registry
