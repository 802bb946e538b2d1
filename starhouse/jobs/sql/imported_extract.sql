SELECT table_name, rows_in AS row_count FROM silver_load_summary
