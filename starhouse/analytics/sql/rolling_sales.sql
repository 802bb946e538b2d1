SELECT order_date, ifnull(sum(sls_sales) FILTER (sls_order_dt = order_date), 0)::BIGINT AS day_sales,
    ifnull(sum(sls_sales), 0)::BIGINT AS sales_30d, count(DISTINCT sls_cust_id) AS customers_30d
FROM (SELECT DISTINCT sls_order_dt AS order_date FROM silver_sales)
JOIN silver_sales ON sls_order_dt BETWEEN order_date - 29 AND order_date
GROUP BY order_date
