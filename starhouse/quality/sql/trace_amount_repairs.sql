SELECT 'sls_sales' AS column_name, raw.sls_sales::VARCHAR AS raw_value, sls_sales::VARCHAR AS cleansed_value,
    count(*) AS row_count, raw.sls_quantity, raw.sls_price
FROM traced_sales
GROUP BY ALL
