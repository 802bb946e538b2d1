SELECT f.*, customer_id, product_number, c.customer_key IS NULL AS customer_missing,
    p.product_key IS NULL AS product_missing
FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (product_key)
WHERE customer_missing OR product_missing
