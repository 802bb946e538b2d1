SELECT min(key) AS cid
FROM (SELECT cid AS key FROM silver_demographics UNION ALL SELECT cst_key FROM silver_customers)
WHERE upper(key[:2]) != 'AW'
GROUP BY upper(rtrim(key, ' '))
