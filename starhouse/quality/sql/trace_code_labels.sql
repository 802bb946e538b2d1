SELECT * EXCLUDE (source) FROM rule_traces
WHERE column_name IN ('cst_marital_status', 'cst_gndr', 'gen', 'prd_line')
