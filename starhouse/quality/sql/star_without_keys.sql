-- Every row of the star as text, without its surrogate keys.
SELECT 'dim_customers' AS object_name, customer_id::VARCHAR AS business_key, c::VARCHAR AS content
FROM (SELECT * EXCLUDE (customer_key) FROM dim_customers) c
UNION ALL
SELECT 'dim_products', upper(rtrim(product_number, ' ')), p::VARCHAR
FROM (SELECT * EXCLUDE (product_key) FROM dim_products) p
UNION ALL
SELECT 'fact_sales', upper(rtrim(order_number, ' ')), s::VARCHAR
FROM (
    SELECT f.* EXCLUDE (customer_key, product_key), customer_id, product_number
    FROM fact_sales f LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)) s
