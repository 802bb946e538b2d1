WITH RECURSIVE uses AS (SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS key FROM crm_cust_info),
links AS (SELECT a.cst_id AS here, b.cst_id AS there FROM uses a JOIN uses b USING (key) WHERE here != there),
reach(customer_id, reached) AS (
    SELECT cst_id, cst_id FROM uses WHERE cst_id IS NOT NULL
    UNION
    SELECT customer_id, there FROM reach JOIN links ON here = reached)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
