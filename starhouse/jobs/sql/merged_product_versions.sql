WITH incoming AS (SELECT DISTINCT * FROM crm_prd_delta WHERE prd_id IS NOT NULL)
SELECT r.prd_id, replace(r.prd_key[:5], '-', '_') AS prd_cat_id, r.prd_key[7:] AS prd_sls_key, r.prd_nm,
    ifnull(r.prd_cost, 0) AS prd_cost,
    ifnull(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(rtrim(r.prd_line, ' '))], 'n/a')
        AS prd_line,
    r.prd_start_dt::DATE AS prd_start_dt, lead(r.prd_start_dt::DATE - 1) OVER versions AS prd_end_dt, from_delta
FROM (
    SELECT *, true AS from_delta FROM incoming
    UNION ALL SELECT *, false FROM crm_prd_info ANTI JOIN incoming USING (prd_id)) r
WINDOW versions AS (
    PARTITION BY upper(rtrim(r.prd_key, ' '))
    ORDER BY r.prd_start_dt NULLS FIRST, r.prd_id NULLS FIRST, r.prd_key NULLS FIRST, r.prd_nm NULLS FIRST,
        r.prd_cost NULLS FIRST, r.prd_line NULLS FIRST, r.prd_end_dt NULLS FIRST)
