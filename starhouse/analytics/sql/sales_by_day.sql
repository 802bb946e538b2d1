SELECT order_date, sum(sales_amount)::BIGINT AS total_sales_amount
FROM dated_sales
GROUP BY ALL
ORDER BY ALL
