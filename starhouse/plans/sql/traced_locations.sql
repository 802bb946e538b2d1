-- The cleansed ERP locations, each with the raw row it came from.
SELECT translate(r.cid, '-', '') AS cid,
    coalesce(
        MAP {'': 'n/a', 'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(trim(r.cntry, ' '))],
        r.cntry, 'n/a') AS cntry,
    r AS raw
FROM erp_loc_a101 r
