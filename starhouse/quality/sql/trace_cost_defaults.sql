SELECT * EXCLUDE (source) FROM rule_traces
WHERE column_name = 'prd_cost'
