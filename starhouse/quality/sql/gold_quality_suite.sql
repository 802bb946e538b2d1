SELECT *, rows_found = 0 AS passed
FROM (
    SELECT 'star_integrity' AS check_name, count(*) AS rows_found FROM check_star_integrity
    UNION ALL SELECT 'customer_key_unique', count(*) FROM check_unique WHERE column_name = 'customer_key'
    UNION ALL SELECT 'product_key_unique', count(*) FROM check_unique WHERE column_name = 'product_key')
