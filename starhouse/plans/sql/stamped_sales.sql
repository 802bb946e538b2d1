SELECT *, TIMESTAMP '2002-06-30' AS dwh_create_date FROM silver_sales
