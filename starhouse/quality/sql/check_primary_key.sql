SELECT *, count(*) AS repetitions
FROM (
    SELECT 'bronze' AS layer, 'cst_id' AS column_name, cst_id AS key_value FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'prd_id', prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', 'cst_id', cst_id FROM silver_customers
    UNION ALL SELECT 'silver', 'prd_id', prd_id FROM silver_products)
GROUP BY layer, column_name, key_value
HAVING repetitions > 1 OR key_value IS NULL
