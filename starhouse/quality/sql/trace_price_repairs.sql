SELECT 'sls_price' AS column_name, raw.sls_price::VARCHAR AS raw_value, sls_price::VARCHAR AS cleansed_value,
    count(*) AS row_count, raw.sls_sales, raw.sls_quantity
FROM traced_sales
GROUP BY ALL
