SELECT order_month, country, len(delays) AS line_count, late_lines, list_avg(delays) AS mean_days,
    delays[(len(delays) * 50 + 99) // 100]::INT AS median_days, delays[(len(delays) * 95 + 99) // 100]::INT AS p95_days
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, upper(rtrim(country, ' ')) AS country,
        count(*) FILTER (shipping_date > due_date) AS late_lines, list_sort(list(shipping_date - order_date)) AS delays
    FROM fact_sales LEFT JOIN dim_customers USING (customer_key)
    WHERE shipping_date >= order_date
    GROUP BY ALL)
