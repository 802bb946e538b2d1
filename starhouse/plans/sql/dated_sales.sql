-- The fact rows that have an order date.
SELECT * FROM fact_sales WHERE order_date IS NOT NULL
