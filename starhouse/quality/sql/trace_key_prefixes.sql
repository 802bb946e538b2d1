SELECT * EXCLUDE (source) FROM rule_traces
WHERE source = 'erp_cust_az12' AND column_name = 'cid'
