SELECT column_name, found_value
FROM (
    SELECT cst_firstname, cst_lastname, cst_gndr, cst_key FROM silver_customers
    UNION ALL BY NAME SELECT prd_nm FROM silver_products
    UNION ALL BY NAME SELECT sls_ord_num FROM silver_sales
    UNION ALL BY NAME SELECT cat, subcat, maintenance FROM erp_px_cat_g1v2)
UNPIVOT (found_value FOR column_name IN (COLUMNS(*)))
WHERE regexp_matches(found_value, '^ +[^ ]')
