SELECT s.* FROM crm_sales_details s
ANTI JOIN crm_sales_delta d ON upper(rtrim(s.sls_ord_num, ' ')) = upper(rtrim(d.sls_ord_num, ' '))
UNION ALL SELECT * FROM crm_sales_delta WHERE sls_ord_num IS NOT NULL
