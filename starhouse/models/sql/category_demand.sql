-- The columns of forecast_category_demand that are not learned.
SELECT upper(rtrim(category, ' ')) AS category, make_date(2002, step, 1) AS forecast_month,
    ifnull(sum(quantity) FILTER (year(order_date) = 2002 AND month(order_date) = step), 0)::BIGINT AS actual_quantity,
    ifnull(sum(quantity) FILTER (year(order_date) = 2001), 0) / 12 AS baseline_quantity
FROM (SELECT *, unnest(range(1, 7)) AS step FROM dated_sales) JOIN dim_products USING (product_key)
WHERE category IS NOT NULL
GROUP BY 1, step
HAVING min(year(order_date)) <= 2001
