SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sum(sls_sales)::BIGINT AS total_sales_amount,
    count(DISTINCT sls_cust_id) AS total_customers, sum(sls_quantity)::BIGINT AS total_quantity
FROM silver_sales
WHERE sls_order_dt IS NOT NULL
GROUP BY ALL
