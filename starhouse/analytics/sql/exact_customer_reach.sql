SELECT grain, date_trunc(nullif(grain, 'all'), sls_order_dt)::DATE AS period_start, count(*) AS line_count,
    count(DISTINCT sls_cust_id) AS customers
FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM silver_sales)
WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
GROUP BY ALL
