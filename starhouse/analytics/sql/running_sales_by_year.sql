SELECT make_date(y.order_date_year, 1, 1) AS order_date_year, total_sales_amount,
    (sum(total_sales_amount) OVER so_far)::BIGINT AS running_total
FROM sales_by_year y
WINDOW so_far AS (ORDER BY y.order_date_year)
ORDER BY ALL
