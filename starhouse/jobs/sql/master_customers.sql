WITH RECURSIVE pairs(a, b) AS (
    SELECT customer_id, group_id FROM customer_identity_groups
    UNION SELECT customer_id_a, customer_id_b FROM duplicate_customer_candidates),
links(here, there) AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(customer_id, reached) AS (
    SELECT cst_id, cst_id FROM silver_customers
    UNION SELECT customer_id, there FROM reach JOIN links ON here = reached),
accounts AS (SELECT customer_id, min(reached) AS master_id FROM reach GROUP BY ALL),
details AS (
    SELECT master_id, count(DISTINCT customer_id) AS account_count,
        any_value(nullif(nullif(COLUMNS('_name|gender|status|country'), ''), 'n/a')
            ORDER BY create_date DESC NULLS LAST, customer_key DESC),
        any_value(birthdate ORDER BY create_date DESC NULLS LAST, customer_key DESC) AS birthdate
    FROM accounts JOIN dim_customers USING (customer_id)
    GROUP BY master_id),
totals AS (
    SELECT master_id, count(sls_cust_id) AS line_count, ifnull(sum(sls_sales), 0)::BIGINT AS total_sales
    FROM accounts LEFT JOIN silver_sales ON sls_cust_id = customer_id
    GROUP BY master_id)
SELECT master_id, account_count, first_name, last_name, gender, marital_status, country, birthdate, line_count,
    total_sales
FROM details JOIN totals USING (master_id)
