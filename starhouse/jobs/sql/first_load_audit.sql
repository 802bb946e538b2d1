SELECT TIMESTAMP '2002-06-30' AS run_time, 'silver' AS layer, table_name, 'loaded' AS status,
    sum(rows_out)::BIGINT AS row_count, NULL::VARCHAR AS error_code
FROM silver_load_summary
GROUP BY ROLLUP (table_name)
