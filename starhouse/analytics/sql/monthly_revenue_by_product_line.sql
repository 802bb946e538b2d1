SELECT product_line, sum(sales_amount)::BIGINT AS total_sales,
    date_diff('month', min(order_date), max(order_date))::INT AS lifespan_months,
    ((200 * sum(sales_amount) + greatest(lifespan_months, 1)) // (2 * greatest(lifespan_months, 1))) / 100
        AS avg_monthly_revenue
FROM dated_sales LEFT JOIN dim_products USING (product_key)
GROUP BY product_line
