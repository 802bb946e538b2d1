SELECT cst_gndr AS crm_gender, gen AS erp_gender, count(*) AS row_count,
    coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender
FROM silver_customers LEFT JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
GROUP BY cst_gndr, gen
