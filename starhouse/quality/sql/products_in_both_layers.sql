-- The checked product columns before and after cleansing.
SELECT 'bronze' AS layer, prd_id, prd_cost, prd_line FROM crm_prd_info
UNION ALL SELECT 'silver', prd_id, prd_cost, prd_line FROM silver_products
