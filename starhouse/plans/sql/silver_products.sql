SELECT * EXCLUDE (raw) FROM traced_products
