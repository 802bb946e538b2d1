SELECT order_year, country,
    (row_number() OVER (PARTITION BY order_year, country ORDER BY total_sales DESC, product_key))::INT AS sales_rank,
    product_key, product_name, total_sales
FROM (
    SELECT year(order_date)::INT AS order_year, upper(rtrim(country, ' ')) AS country, product_key,
        sum(sales_amount)::BIGINT AS total_sales
    FROM dated_sales LEFT JOIN dim_customers USING (customer_key)
    WHERE sales_amount IS NOT NULL
    GROUP BY ALL)
JOIN dim_products USING (product_key)
QUALIFY sales_rank <= 10
