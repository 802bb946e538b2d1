SELECT spelling AS category, sales::BIGINT AS total_sales_amount, overall::BIGINT AS overall_sales,
    ifnull(rtrim(rtrim(printf('%.2f', ((20000 * sales + overall) // nullif(2 * overall, 0)) / 100), '0'), '.'), '')
        || '%'
        AS percentage_of_total
FROM (
    SELECT min(category) AS spelling, sum(sales_amount) AS sales, (SELECT sum(sales_amount) FROM fact_sales) AS overall
    FROM fact_sales LEFT JOIN dim_products USING (product_key)
    GROUP BY upper(rtrim(category, ' ')))
ORDER BY 4 DESC
