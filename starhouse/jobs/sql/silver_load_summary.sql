WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM silver_categories),
inputs AS (
    SELECT 'crm_cust_info' AS table_name, count(*) AS rows_in FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2)
SELECT table_name, rows_in, count(texts) AS rows_out,
    ifnull(sum(len(texts) - list_count(texts)), 0)::BIGINT AS null_cells,
    ifnull(sum(len([text FOR text IN texts IF text = 'n/a'])), 0)::BIGINT AS na_cells,
    if(count(texts) > 0, TIMESTAMP '2002-06-30', NULL) AS dwh_create_date
FROM inputs LEFT JOIN cells USING (table_name)
GROUP BY table_name, rows_in
