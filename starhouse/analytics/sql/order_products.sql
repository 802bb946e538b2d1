-- The set of products in each order.
SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS basket, upper(rtrim(sls_prd_key, ' ')) AS product
FROM crm_sales_details
WHERE basket IS NOT NULL AND product IS NOT NULL
