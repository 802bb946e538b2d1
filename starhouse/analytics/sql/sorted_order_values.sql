SELECT order_year, list_sort(list(value)) AS order_values
FROM (
    SELECT year(min(sls_order_dt)) AS order_year, sum(sls_sales) AS value
    FROM silver_sales
    WHERE sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_sales IS NOT NULL
    GROUP BY upper(rtrim(sls_ord_num, ' ')))
GROUP BY order_year
