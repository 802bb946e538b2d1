WITH yearly AS (
    SELECT product_key, year(order_date)::INT AS order_year, sum(sales_amount) AS s, sum(quantity) AS q
    FROM dated_sales
    WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL AND quantity > 0
    GROUP BY ALL),
compared AS (
    SELECT *, (2 * q * s0 + q0) // (2 * q0) AS v
    FROM yearly
    FULL JOIN (SELECT product_key, order_year + 1 AS order_year, s AS s0, q AS q0 FROM yearly)
        USING (product_key, order_year))
SELECT order_year, upper(rtrim(category, ' ')) AS category, sum(ifnull(s0, 0))::BIGINT AS previous_sales,
    sum(if(s0 IS NULL, s, 0))::BIGINT AS new_sales, sum(if(s IS NULL, s0, 0))::BIGINT AS lost_sales,
    sum(ifnull(v - s0, 0))::BIGINT AS volume_effect, sum(ifnull(s - v, 0))::BIGINT AS price_effect,
    sum(ifnull(s, 0))::BIGINT AS total_sales
FROM compared JOIN dim_products USING (product_key)
WHERE order_year IN (SELECT order_year FROM yearly)
GROUP BY ALL
