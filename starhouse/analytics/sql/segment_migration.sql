WITH years AS (SELECT DISTINCT year(order_date)::INT AS y FROM dated_sales WHERE customer_key IS NOT NULL),
year_ends AS (
    SELECT customer_key, y,
        if(date_diff('month', min(order_date), max(order_date)) < 12 OR sum(sales_amount) IS NULL, 'New',
            if(sum(sales_amount) > 5000, 'VIP', 'Regular')) AS segment
    FROM dated_sales JOIN (SELECT y FROM years UNION SELECT y - 1 FROM years) ON year(order_date) <= y
    WHERE customer_key IS NOT NULL
    GROUP BY customer_key, y)
SELECT later.y AS segment_year, ifnull(earlier.segment, 'None') AS from_segment, later.segment AS to_segment,
    count(*) AS customers
FROM year_ends later
LEFT JOIN year_ends earlier ON earlier.customer_key = later.customer_key AND earlier.y = later.y - 1
WHERE later.y IN (FROM years)
GROUP BY ALL
