-- The columns of the churn and spend predictions that are not learned.
SELECT sls_cust_id AS customer_id,
    (DATE '2001-06-30' - max(sls_order_dt) FILTER (sls_order_dt <= '2001-06-30'))::INT AS days_since_order,
    count(*) FILTER (sls_order_dt BETWEEN '2001-07-01' AND '2002-06-30') = 0 AS churned,
    ifnull(sum(sls_sales) FILTER (sls_order_dt BETWEEN '2000-07-01' AND '2001-06-30'), 0)::BIGINT AS previous_sales,
    ifnull(sum(sls_sales) FILTER (sls_order_dt BETWEEN '2001-07-01' AND '2002-06-30'), 0)::BIGINT AS actual_sales
FROM silver_sales
WHERE sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
HAVING min(sls_order_dt) <= '2001-06-30'
