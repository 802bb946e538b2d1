-- The columns of predict_product_category that are not learned.
SELECT product_key, upper(rtrim(category, ' ')) AS known_category
FROM dim_products
WHERE category IS NULL OR product_key % 5 = 0
