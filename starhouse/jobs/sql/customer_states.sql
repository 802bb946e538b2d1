-- Every CRM record of the table and of the delivery, cleansed, with its rank from best to worst.
SELECT r.* REPLACE (
        trim(r.cst_firstname, ' ') AS cst_firstname,
        trim(r.cst_lastname, ' ') AS cst_lastname,
        ifnull(MAP {'M': 'Married', 'S': 'Single'}[upper(trim(r.cst_marital_status, ' '))],
            'n/a') AS cst_marital_status,
        ifnull(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(r.cst_gndr, ' '))], 'n/a') AS cst_gndr),
    row_number() OVER (
        ORDER BY r.cst_create_date DESC NULLS LAST, r.cst_key DESC NULLS LAST, r.cst_firstname DESC NULLS LAST,
            r.cst_lastname DESC NULLS LAST, r.cst_marital_status DESC NULLS LAST, r.cst_gndr DESC NULLS LAST) AS place
FROM (SELECT *, false AS delivered FROM crm_cust_info UNION ALL SELECT *, true FROM crm_cust_delta) r
WHERE cst_id IS NOT NULL
