-- The cleansed order lines, each with the raw row it came from.
SELECT raw.sls_ord_num, raw.sls_prd_key, raw.sls_cust_id,
    days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
    if(q IS NOT NULL AND p IS NOT NULL, abs(q * p), if(s > 0, s, NULL)) AS sls_sales,
    abs(q) AS sls_quantity,
    if(p > 0, p, abs(s) // nullif(abs(q), 0)) AS sls_price,
    raw
FROM (
    SELECT r AS raw, sls_sales::BIGINT AS s, sls_quantity::BIGINT AS q, sls_price::BIGINT AS p,
        [try_strptime(regexp_extract(n::VARCHAR, '^[0-9]{8}$'), '%Y%m%d')::DATE
            FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days
    FROM crm_sales_details r)
