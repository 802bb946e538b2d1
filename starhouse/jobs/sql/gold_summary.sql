SELECT 'fact_sales' AS object_name, count(*) AS row_count, count(DISTINCT customer_key) AS customers,
    count(DISTINCT product_key) AS products, sum(sales_amount)::BIGINT AS total_sales
FROM fact_sales
UNION ALL SELECT 'dim_customers', count(*), count(DISTINCT customer_key), NULL, NULL FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), NULL, count(DISTINCT product_key), NULL FROM dim_products
UNION ALL
SELECT 'report_customers', count(*), count(DISTINCT customer_key), NULL, sum(total_sales)::BIGINT FROM report_customers
UNION ALL
SELECT 'report_products', count(*), NULL, count(DISTINCT product_key), sum(total_sales)::BIGINT FROM report_products
