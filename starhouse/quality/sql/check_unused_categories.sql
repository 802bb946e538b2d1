SELECT id, upper(rtrim(id, ' ')) IS NOT DISTINCT FROM 'CO_PD' AS expected
FROM erp_px_cat_g1v2
WHERE upper(rtrim(id, ' ')) NOT IN (SELECT upper(rtrim(prd_cat_id, ' ')) FROM silver_products)
