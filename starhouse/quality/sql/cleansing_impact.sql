WITH cells(column_name, was, became) AS (
    SELECT 'sls_order_dt', raw.sls_order_dt::VARCHAR, strftime(sls_order_dt, '%Y%m%d') FROM traced_sales
    UNION ALL SELECT 'sls_ship_dt', raw.sls_ship_dt, strftime(sls_ship_dt, '%Y%m%d') FROM traced_sales
    UNION ALL SELECT 'sls_due_dt', raw.sls_due_dt, strftime(sls_due_dt, '%Y%m%d') FROM traced_sales
    UNION ALL SELECT 'sls_sales', raw.sls_sales, sls_sales FROM traced_sales
    UNION ALL SELECT 'sls_quantity', raw.sls_quantity, sls_quantity FROM traced_sales
    UNION ALL SELECT 'sls_price', raw.sls_price, sls_price FROM traced_sales
    UNION ALL SELECT 'prd_cost', raw.prd_cost, prd_cost FROM traced_products
    UNION ALL SELECT 'prd_line', raw.prd_line, prd_line FROM traced_products
    UNION ALL SELECT 'prd_end_dt', raw.prd_end_dt::DATE::VARCHAR, prd_end_dt::VARCHAR FROM traced_products
    UNION ALL SELECT 'bdate', raw.bdate::VARCHAR, bdate::VARCHAR FROM traced_demographics
    UNION ALL SELECT 'gen', raw.gen, gen FROM traced_demographics
    UNION ALL SELECT 'cntry', raw.cntry, cntry FROM traced_locations)
SELECT name AS column_name,
    count(*) FILTER (was IS NULL AND became IS NOT NULL) AS filled,
    count(*) FILTER (was IS NOT NULL AND became IS NULL) AS cleared,
    count(*) FILTER (was != became) AS changed,
    count(cells.column_name) FILTER (was IS NOT DISTINCT FROM became) AS kept
FROM unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price', 'prd_cost',
    'prd_line',
    'prd_end_dt', 'bdate', 'gen', 'cntry']) repaired(name)
LEFT JOIN cells ON cells.column_name = name
GROUP BY name
