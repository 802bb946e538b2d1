SELECT cst_id AS customer_id, row_number() OVER (ORDER BY min(load), cst_id) AS customer_key, min(load) AS load_no
FROM (SELECT cst_id, 1 AS load FROM crm_cust_info UNION SELECT cst_id, 2 FROM crm_cust_delta)
WHERE cst_id IS NOT NULL
GROUP BY cst_id
