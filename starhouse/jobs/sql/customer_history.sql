WITH daily AS (
    SELECT DISTINCT ON (cst_id, cst_create_date) cst_id, cst_create_date AS valid_from,
        struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) AS state
    FROM customer_states
    WHERE cst_create_date IS NOT NULL
    ORDER BY place),
changes AS (FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY valid_from))
SELECT cst_id, valid_from, lead(valid_from - 1) OVER (PARTITION BY cst_id ORDER BY valid_from) AS valid_to,
    unnest(state)
FROM changes
