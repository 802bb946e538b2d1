SELECT *, row_number() OVER best_first AS sales_rank, (sum(total_sales) OVER best_first)::BIGINT AS running_sales,
    running_sales / nullif(sum(total_sales) OVER (), 0) AS running_share
FROM (
    SELECT product_key, product_name, ifnull(sum(sales_amount), 0)::BIGINT AS total_sales
    FROM dim_products LEFT JOIN fact_sales USING (product_key)
    GROUP BY ALL)
WINDOW best_first AS (ORDER BY total_sales DESC, product_key)
