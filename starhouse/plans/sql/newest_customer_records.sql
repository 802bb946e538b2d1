SELECT DISTINCT ON (cst_id) *
FROM crm_cust_info
WHERE cst_id IS NOT NULL
ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
    cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST
