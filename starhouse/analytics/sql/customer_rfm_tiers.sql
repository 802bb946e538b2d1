SELECT customer_key, last_order, total_orders, total_sales,
    (ntile(3) OVER (ORDER BY last_order DESC NULLS LAST, customer_key))::INT AS recency_tier,
    (ntile(3) OVER (ORDER BY total_orders DESC NULLS LAST, customer_key))::INT AS frequency_tier,
    (ntile(3) OVER (ORDER BY total_sales DESC NULLS LAST, customer_key))::INT AS spend_tier
FROM report_customers
WHERE customer_key IS NOT NULL
