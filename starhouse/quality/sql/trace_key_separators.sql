SELECT * EXCLUDE (source) FROM rule_traces
WHERE source = 'erp_loc_a101' AND column_name = 'cid'
