SELECT grouping(order_year, country, category)::INT AS rolled_up, order_year, country, category,
    ifnull(sum(sales_amount), 0)::BIGINT AS total_sales,
        count(DISTINCT upper(rtrim(order_number, ' '))) AS total_orders,
    count(DISTINCT customer_key) AS total_customers
FROM (
    SELECT f.*, year(order_date)::INT AS order_year, upper(rtrim(country, ' ')) AS country,
        upper(rtrim(category, ' ')) AS category
    FROM fact_sales f LEFT JOIN dim_customers USING (customer_key) LEFT JOIN dim_products USING (product_key))
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
