SELECT upper(rtrim(cid, ' ')) AS customer_number, count(crm) AS crm_rows, count(demographic) AS demographic_rows,
    count(cntry) AS location_rows,
    count(DISTINCT gen) FILTER (gen IN ('Male', 'Female')) = 2 AS gender_conflict,
    count(DISTINCT bdate) > 1 AS birthdate_conflict,
    count(DISTINCT nullif(upper(rtrim(cntry, ' ')), 'N/A')) > 1 AS country_conflict
FROM (
    SELECT cst_key AS cid, cst_gndr AS gen, 1 AS crm FROM silver_customers
    UNION ALL BY NAME SELECT *, 1 AS demographic FROM silver_demographics
    UNION ALL BY NAME SELECT * FROM silver_locations)
WHERE cid IS NOT NULL
GROUP BY customer_number
HAVING [crm_rows, demographic_rows, location_rows] != [1, 1, 1]
    OR gender_conflict OR birthdate_conflict OR country_conflict
