SELECT * EXCLUDE (id)
FROM silver_products
LEFT JOIN silver_categories ON upper(rtrim(id, ' ')) = upper(rtrim(prd_cat_id, ' '))
