SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_price,
    median(sls_price) OVER (PARTITION BY upper(rtrim(sls_prd_key, ' ')), year(sls_order_dt)) AS median_price
FROM silver_sales
WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_price > 0
QUALIFY sls_price > 3 * median_price OR 3 * sls_price < median_price
