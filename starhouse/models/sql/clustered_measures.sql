-- The columns of cluster_customers that are not learned.
SELECT customer_key, total_orders, total_sales, recency_months FROM report_customers WHERE customer_key IS NOT NULL
