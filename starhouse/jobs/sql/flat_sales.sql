SELECT f.*, year(order_date)::INT AS order_year, customer_id, country, gender, marital_status, birthdate,
    product_number, product_name, category, subcategory, product_line, cost
FROM fact_sales f LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key)
