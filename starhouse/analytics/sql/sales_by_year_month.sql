SELECT year(order_date_trunc_month)::INT AS order_date_year, month(order_date_trunc_month)::INT AS order_date_month,
    * EXCLUDE (order_date_trunc_month)
FROM sales_by_month
ORDER BY ALL
