SELECT *
FROM silver_sales
WHERE (least(sls_sales, sls_quantity) > 0 AND sls_quantity::HUGEINT * sls_price = sls_sales) IS NOT TRUE
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
