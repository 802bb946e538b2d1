-- Raw records that cleanse to the customers as the delivery leaves them.
SELECT * EXCLUDE (outcome) REPLACE (cst_marital_status[1] AS cst_marital_status, cst_gndr[1] AS cst_gndr)
FROM upserted_customers
