SELECT sls_order_dt AS order_date, count(*) AS line_count,
    count(*) FILTER ((least(sls_sales, sls_quantity) > 0 AND sls_quantity::HUGEINT * sls_price = sls_sales) IS NOT TRUE)
        AS bad_measures,
    count(*) FILTER (least(sls_ship_dt, sls_due_dt) < sls_order_dt OR sls_due_dt < sls_ship_dt) AS bad_dates,
    count(*) - count(cst_id) AS unknown_customers, count(*) - count(number) AS unknown_products
FROM silver_sales
LEFT JOIN silver_customers ON cst_id = sls_cust_id
LEFT JOIN (SELECT DISTINCT upper(rtrim(prd_sls_key, ' ')) AS number FROM silver_products)
    ON number = upper(rtrim(sls_prd_key, ' '))
GROUP BY ALL
