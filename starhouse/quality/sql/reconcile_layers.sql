WITH lines AS (
    SELECT year(sls_order_dt)::INT AS order_year, raw.sls_sales AS stated, sls_sales,
        (SELECT count(*) FROM dim_customers WHERE customer_id = sls_cust_id) AS customers,
        (SELECT count(*) FROM dim_products WHERE upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' ')))
            AS products
    FROM traced_sales),
facts AS (
    SELECT year(order_date) AS fact_year, count(*) AS fact_rows, ifnull(sum(sales_amount), 0)::BIGINT AS gold_sales
    FROM fact_sales
    GROUP BY ALL)
SELECT order_year, count(*) AS source_lines, fact_rows, ifnull(sum(stated), 0)::BIGINT AS bronze_sales,
    ifnull(sum(sls_sales), 0)::BIGINT AS silver_sales, gold_sales,
    count(*) FILTER (stated IS DISTINCT FROM sls_sales) AS repaired_lines,
    count(*) FILTER (customers > 1 OR products > 1) AS multiplied_lines,
    count(*) FILTER (customers = 0 OR products = 0) AS unmatched_lines
FROM lines JOIN facts ON fact_year IS NOT DISTINCT FROM order_year
GROUP BY ALL
