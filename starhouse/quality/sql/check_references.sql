SELECT 'sls_prd_key' AS column_name, sls_prd_key AS missing_value
FROM silver_sales
WHERE upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT upper(rtrim(prd_sls_key, ' ')) FROM silver_products)
UNION ALL
SELECT 'sls_cust_id', sls_cust_id::VARCHAR FROM silver_sales
WHERE sls_cust_id NOT IN (SELECT cst_id FROM silver_customers)
UNION ALL
SELECT 'cid', cid
FROM silver_locations
WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers)
