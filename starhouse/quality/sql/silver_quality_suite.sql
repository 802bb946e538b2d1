WITH checks AS (
    SELECT check_name, unnest(columns) AS column_name, judged
    FROM (VALUES
        ('check_primary_key', ['cst_id', 'prd_id'], true),
        ('check_whitespace', ['cst_firstname', 'cst_lastname', 'cst_gndr', 'cst_key', 'prd_nm', 'sls_ord_num', 'cat',
            'subcat', 'maintenance'], true),
        ('profile_domain', ['cst_gndr', 'cst_marital_status', 'gen', 'maintenance'], true),
        ('profile_domain', ['cntry', 'cat', 'subcat'], false),
        ('check_date_order', ['prd_end_dt', 'sls_order_dt', 'sls_ship_dt'], true),
        ('check_references', ['sls_prd_key', 'sls_cust_id', 'cid'], true),
        ('check_product_cost', ['prd_cost'], true),
        ('check_product_line', ['prd_line'], true),
        ('check_measures', ['sls_sales'], true),
        ('check_key_format', ['cid'], true),
        ('check_birthdates', ['bdate'], true),
        ('check_unused_categories', ['id'], true),
        ('key_listing', ['prd_key', 'id', 'sls_prd_key'], false)) listed(check_name, columns, judged)),
findings(check_name, column_name, fine) AS (
    SELECT 'check_primary_key', column_name, false FROM check_primary_key WHERE layer = 'silver'
    UNION ALL SELECT 'check_whitespace', column_name, false FROM check_whitespace
    UNION ALL SELECT 'profile_domain', column_name, expected IS NOT FALSE FROM profile_domain
    UNION ALL SELECT 'check_date_order', column_name, false FROM check_date_order
    UNION ALL SELECT 'check_references', column_name, false FROM check_references
    UNION ALL SELECT 'check_product_cost', 'prd_cost', false FROM check_product_cost WHERE layer = 'silver'
    UNION ALL SELECT 'check_product_line', 'prd_line', false FROM check_product_line WHERE layer = 'silver'
    UNION ALL SELECT 'check_measures', 'sls_sales', false FROM check_measures
    UNION ALL SELECT 'check_key_format', 'cid', false FROM check_key_format
    UNION ALL SELECT 'check_birthdates', 'bdate', false FROM check_birthdates
    UNION ALL SELECT 'check_unused_categories', 'id', expected FROM check_unused_categories
    UNION ALL SELECT 'key_listing', 'prd_key', true FROM crm_prd_info
    UNION ALL SELECT 'key_listing', 'id', true FROM erp_px_cat_g1v2
    UNION ALL SELECT 'key_listing', 'sls_prd_key', true FROM crm_sales_details)
SELECT check_name, column_name, count(fine) AS rows_found, if(judged, bool_and(fine) IS NOT FALSE, NULL) AS passed
FROM checks LEFT JOIN findings USING (check_name, column_name)
GROUP BY check_name, column_name, judged
