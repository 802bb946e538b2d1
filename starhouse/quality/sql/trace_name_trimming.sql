SELECT * EXCLUDE (source) FROM rule_traces
WHERE column_name IN ('cst_firstname', 'cst_lastname')
