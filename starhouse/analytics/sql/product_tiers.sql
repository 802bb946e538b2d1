SELECT product_key, sum(sales_amount)::BIGINT AS total_sales,
    ['High-Performer', 'Mid-Performer', 'Low-Performer'][
        ntile(3) OVER (ORDER BY sum(sales_amount) DESC NULLS LAST, product_key)] AS product_segment
FROM dated_sales
WHERE product_key IS NOT NULL
GROUP BY product_key
