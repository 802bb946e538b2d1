SELECT *
FROM (
    SELECT sls_ord_num, product_key, customer_key, s.* EXCLUDE (sls_ord_num, sls_prd_key, sls_cust_id)
    FROM silver_sales s
    LEFT JOIN dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
    LEFT JOIN dim_customers ON customer_id = sls_cust_id
) lines(order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price)
