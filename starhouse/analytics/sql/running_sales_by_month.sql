SELECT order_date_trunc_month AS order_date_month, total_sales_amount,
    (sum(total_sales_amount) OVER so_far)::BIGINT AS sales_running_total
FROM sales_by_month
WINDOW so_far AS (ORDER BY order_date_trunc_month)
ORDER BY ALL
