SELECT * EXCLUDE (raw) FROM traced_sales
