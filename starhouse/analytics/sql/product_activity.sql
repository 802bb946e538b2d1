SELECT product_key, min(order_date) AS first_day, max(order_date) AS last_day,
    date_diff('month', first_day, last_day)::INT AS lifespan_months,
    date_diff('month', last_day, DATE '2002-06-30')::INT AS recency_months
FROM dated_sales
GROUP BY product_key
