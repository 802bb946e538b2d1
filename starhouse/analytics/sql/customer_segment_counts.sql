SELECT count(customer_key) AS total_customers, customer_segment AS client_segments
FROM customer_loyalty
GROUP BY ALL
ORDER BY 2
