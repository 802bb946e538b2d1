-- Every pair of a raw value and the cleansed value it becomes, per table and column.
SELECT source, unnest(cell), count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS source, unnest([
        {column_name: 'cst_firstname', raw_value: cst_firstname, cleansed_value: trim(cst_firstname, ' ')},
        ('cst_lastname', cst_lastname, trim(cst_lastname, ' ')),
        ('cst_marital_status', cst_marital_status,
            ifnull(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(cst_marital_status, ' '))], 'n/a')),
        ('cst_gndr', cst_gndr, ifnull(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a'))]) AS cell
    FROM crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', unnest([
        ('prd_cat_id', raw.prd_key, prd_cat_id), ('prd_sls_key', raw.prd_key, prd_sls_key),
        ('prd_line', raw.prd_line, prd_line), ('prd_cost', raw.prd_cost::VARCHAR, prd_cost::VARCHAR),
        ('prd_end_dt', raw.prd_end_dt::VARCHAR, prd_end_dt::VARCHAR)])
    FROM traced_products
    UNION ALL
    SELECT 'crm_sales_details', unnest([
        ('sls_order_dt', raw.sls_order_dt::VARCHAR, sls_order_dt::VARCHAR),
        ('sls_ship_dt', raw.sls_ship_dt::VARCHAR, sls_ship_dt::VARCHAR),
        ('sls_due_dt', raw.sls_due_dt::VARCHAR, sls_due_dt::VARCHAR),
        ('sls_sales', raw.sls_sales::VARCHAR, sls_sales::VARCHAR),
        ('sls_quantity', raw.sls_quantity::VARCHAR, sls_quantity::VARCHAR),
        ('sls_price', raw.sls_price::VARCHAR, sls_price::VARCHAR)])
    FROM traced_sales
    UNION ALL
    SELECT 'erp_cust_az12',
        unnest([('cid', raw.cid, cid), ('bdate', raw.bdate::VARCHAR, bdate::VARCHAR), ('gen', raw.gen, gen)])
    FROM traced_demographics
    UNION ALL
    SELECT 'erp_loc_a101', unnest([('cid', raw.cid, cid), ('cntry', raw.cntry, cntry)]) FROM traced_locations)
GROUP BY source, cell
