SELECT date_trunc('month', order_date)::DATE AS order_date_trunc_month, sum(sales_amount)::BIGINT AS total_sales_amount,
    count(DISTINCT customer_key) AS total_customers, sum(quantity)::BIGINT AS total_quantity
FROM dated_sales
GROUP BY ALL
ORDER BY ALL
