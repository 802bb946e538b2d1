SELECT *,
    (upper(rtrim(category_id, ' ')) IN (SELECT upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2)) IS TRUE AS has_category,
    (upper(rtrim(product_number, ' ')) IN (SELECT upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details)) IS TRUE
        AS has_sales
FROM (
    SELECT spelling AS prd_key, replace(spelling[:5], '-', '_') AS category_id, spelling[7:] AS product_number
    FROM (SELECT min(prd_key) AS spelling FROM crm_prd_info GROUP BY upper(rtrim(prd_key, ' '))))
