SELECT customer_key, sum(sales_amount)::BIGINT AS total_sales,
    date_diff('month', min(order_date), max(order_date))::INT AS lifespan_months,
    if(lifespan_months >= 12 AND total_sales IS NOT NULL, if(total_sales > 5000, 'VIP', 'Regular'), 'New')
        AS customer_segment
FROM fact_sales
GROUP BY customer_key
