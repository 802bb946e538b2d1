WITH sides AS (SELECT DISTINCT ON (cst_id, delivered) * EXCLUDE (place) FROM customer_states ORDER BY place),
merged AS (
    SELECT DISTINCT ON (cst_id) * EXCLUDE (delivered) FROM sides
    ORDER BY cst_create_date DESC NULLS LAST, delivered DESC)
SELECT merged.*,
    if(stored.cst_id IS NULL, 'inserted', if(stored IS DISTINCT FROM merged, 'updated', 'unchanged')) AS outcome
FROM merged LEFT JOIN silver_customers AS stored USING (cst_id)
