SELECT order_year, spelling AS product_name, sales AS sales_by_year,
    (sum(sales) OVER product // nullif(count(sales) OVER product, 0))::BIGINT AS total_avg_sales,
    sales - total_avg_sales AS avg_sales_diff,
    ['Decrease', 'Average', 'Increase'][2 + ifnull(sign(avg_sales_diff), 0)] AS avg_change,
    lag(sales) OVER (product ORDER BY order_year) AS previous_year_sales,
    if(previous_year_sales IS NULL, 'n/a',
        ['Decrease', 'No change', 'Increase'][2 + ifnull(sign(sales - previous_year_sales), 0)])
        AS previous_year_difference
FROM (
    SELECT upper(rtrim(product_name, ' ')) AS name, year(order_date)::INT AS order_year,
        min(product_name) AS spelling, sum(sales_amount)::BIGINT AS sales
    FROM dated_sales LEFT JOIN dim_products USING (product_key)
    GROUP BY ALL)
WINDOW product AS (PARTITION BY name)
ORDER BY name NULLS FIRST, order_year
