SELECT column_name, min(spelling) AS found_value,
    list_contains(any_value(allowed), ifnull(upper(rtrim(min(spelling), ' ')), '')) AS expected
FROM (
    SELECT 'cst_gndr' AS column_name, cst_gndr AS spelling, ['MALE', 'FEMALE', 'N/A'] AS allowed FROM silver_customers
    UNION ALL SELECT 'cst_marital_status', cst_marital_status, ['SINGLE', 'MARRIED'] FROM silver_customers
    UNION ALL SELECT 'gen', gen, ['MALE', 'FEMALE', 'N/A'] FROM silver_demographics
    UNION ALL SELECT 'cntry', cntry, NULL FROM silver_locations
    UNION ALL SELECT 'cat', cat, NULL FROM erp_px_cat_g1v2
    UNION ALL SELECT 'subcat', subcat, NULL FROM erp_px_cat_g1v2
    UNION ALL SELECT 'maintenance', maintenance, ['YES', 'NO'] FROM erp_px_cat_g1v2)
GROUP BY column_name, upper(rtrim(spelling, ' '))
ORDER BY column_name, upper(min(spelling)) NULLS FIRST
