SELECT * EXCLUDE (source) FROM rule_traces
WHERE column_name IN ('sls_order_dt', 'sls_ship_dt', 'sls_due_dt')
