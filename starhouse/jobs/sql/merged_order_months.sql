WITH incoming AS (
    SELECT upper(rtrim(sls_ord_num, ' ')) AS number,
        try_strptime(regexp_extract(sls_order_dt::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE AS day,
        ifnull(abs(sls_quantity::BIGINT * sls_price), if(sls_sales > 0, sls_sales, NULL)) AS sales
    FROM crm_sales_delta
    WHERE number IS NOT NULL),
lines AS (
    SELECT day, sales, 'added' AS fate FROM incoming
    UNION ALL
    SELECT sls_order_dt, sls_sales,
        if(upper(rtrim(sls_ord_num, ' ')) IN (SELECT number FROM incoming), 'removed', 'kept')
    FROM silver_sales)
SELECT date_trunc('month', day)::DATE AS order_month, count(*) FILTER (fate != 'added') AS lines_before,
    count(*) FILTER (fate = 'removed') AS lines_removed, count(*) FILTER (fate = 'added') AS lines_added,
    count(*) FILTER (fate != 'removed') AS lines_after,
    ifnull(sum(sales) FILTER (fate != 'removed'), 0)::BIGINT AS sales_after
FROM lines
GROUP BY ALL
