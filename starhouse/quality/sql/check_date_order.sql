SELECT 'prd_end_dt' AS column_name, prd_id, prd_sls_key, prd_start_dt, prd_end_dt
FROM silver_products
WHERE prd_end_dt < prd_start_dt
UNION ALL BY NAME
SELECT 'sls_order_dt' AS column_name, sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt
FROM silver_sales
WHERE least(sls_ship_dt, sls_due_dt) < sls_order_dt
UNION ALL BY NAME
SELECT 'sls_ship_dt' AS column_name, sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt
FROM silver_sales
WHERE sls_due_dt < sls_ship_dt
