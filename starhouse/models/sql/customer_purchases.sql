-- What each customer bought up to the cutoff of the offers, and after it.
SELECT DISTINCT sls_cust_id AS customer_id, upper(rtrim(sls_prd_key, ' ')) AS product_number,
    sls_order_dt > '2001-06-30' AS held_out
FROM silver_sales
WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
