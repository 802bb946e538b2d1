-- The cleansed ERP customers, each with the raw row it came from.
SELECT regexp_replace(r.cid, '^NAS', '', 'i') AS cid, if(r.bdate <= DATE '2002-06-30', r.bdate, NULL) AS bdate,
    ifnull(MAP {'F': 'Female', 'FEMALE': 'Female', 'M': 'Male', 'MALE': 'Male'}[upper(trim(r.gen, ' '))], 'n/a') AS gen,
    r AS raw
FROM erp_cust_az12 r
