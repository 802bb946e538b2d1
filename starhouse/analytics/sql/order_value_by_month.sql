SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(DISTINCT upper(rtrim(order_number, ' '))) AS total_orders,
    ((200 * sum(sales_amount) + total_orders) // nullif(2 * total_orders, 0)) / 100 AS avg_order_value
FROM dated_sales
GROUP BY order_month
ORDER BY order_month
