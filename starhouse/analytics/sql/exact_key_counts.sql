SELECT 'sls_cust_id' AS column_name, sls_cust_id::VARCHAR AS key_value, count(*) AS lines
FROM crm_sales_details
GROUP BY ALL
UNION ALL
SELECT 'sls_prd_key', upper(rtrim(sls_prd_key, ' ')), count(*) FROM crm_sales_details GROUP BY ALL
