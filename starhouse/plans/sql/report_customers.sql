SELECT customer_key, customer_number, ifnull(first_name, '') || ' ' || ifnull(last_name, '') AS customer_name,
    (2002 - year(birthdate))::INT AS customer_age,
    if(customer_age < 20, 'Under 20',
        ifnull(MAP {2: '20-29', 3: '30-39', 4: '40-49'}[customer_age // 10], '50 and Above')) AS age_group,
    orders AS total_orders, sales::BIGINT AS total_sales, units::BIGINT AS total_quantity, products AS total_products,
    ((200 * sales + orders) // nullif(2 * orders, 0)) / 100 AS avg_order_value,
    ((200 * sales + greatest(months, 1)) // (2 * greatest(months, 1))) / 100 AS avg_monthly_spend,
    if(months < 12 OR sales IS NULL, 'New', if(sales > 5000, 'VIP', 'Regular')) AS customer_segment,
    first_order, last_order, months::INT AS lifespan_months,
    date_diff('month', last_order, DATE '2002-06-30')::INT AS recency_months
FROM (
    SELECT customer_key, count(DISTINCT upper(rtrim(order_number, ' '))) AS orders, sum(sales_amount) AS sales,
        sum(quantity) AS units, count(DISTINCT product_key) AS products, min(order_date) AS first_order,
        max(order_date) AS last_order, date_diff('month', first_order, last_order) AS months
    FROM dated_sales
    GROUP BY customer_key)
LEFT JOIN dim_customers USING (customer_key)
