SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, upper(rtrim(prd_cat_id, ' ')) AS category_id,
    count(*) AS line_count, sum(sls_sales)::BIGINT AS total_sales, sum(sls_quantity * prd_cost)::BIGINT AS total_cost,
    total_sales - total_cost AS gross_margin
FROM (
    SELECT DISTINCT ON (line) *
    FROM (SELECT *, row_number() OVER () AS line FROM silver_sales)
    LEFT JOIN silver_products ON upper(rtrim(prd_sls_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
        AND sls_order_dt BETWEEN prd_start_dt AND ifnull(prd_end_dt, DATE '9999-12-31')
    WHERE sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
    ORDER BY prd_start_dt DESC, prd_cost DESC, prd_cat_id DESC)
GROUP BY order_month, category_id
