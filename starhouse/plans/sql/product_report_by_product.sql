-- Unit prices are summed in units of 1e-15, each rounded up, so that a mean of exactly half a cent rounds up.
SELECT product_key, product_name, category, subcategory, orders AS total_orders,
    units::BIGINT AS total_quantity_sold, sales::BIGINT AS total_sales,
    ((unit_prices // priced + 5_000_000_000_000) // 10_000_000_000_000) / 100 AS avg_selling_price,
    ((200 * sales + orders) // nullif(2 * orders, 0)) / 100 AS avg_order_revenue,
    ((200 * sales + greatest(months, 1)) // (2 * greatest(months, 1))) / 100 AS avg_monthly_revenue,
    ['High-Performer', 'Mid-Performer', 'Low-Performer'][
        ntile(3) OVER (ORDER BY sales DESC NULLS LAST, product_key NULLS FIRST)] AS product_segment,
    first_order_date, last_order_date, months::INT AS lifespan_months,
    date_diff('month', last_order_date, DATE '2002-06-30')::INT AS recency_months, buyers AS total_customers
FROM (
    SELECT product_key, count(DISTINCT upper(rtrim(order_number, ' '))) AS orders,
        count(DISTINCT customer_key) AS buyers, sum(sales_amount) AS sales, sum(quantity) AS units,
        sum((sales_amount::HUGEINT * 1_000_000_000_000_000 + quantity - 1) // nullif(quantity, 0)) AS unit_prices,
        nullif(count(sales_amount) FILTER (quantity > 0), 0) AS priced,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        date_diff('month', first_order_date, last_order_date) AS months
    FROM dated_sales
    GROUP BY product_key)
LEFT JOIN dim_products USING (product_key)
