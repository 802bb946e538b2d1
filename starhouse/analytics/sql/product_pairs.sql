WITH held AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM order_products)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both, a.orders AS orders_a,
    b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT basket) FROM held) / (a.orders * b.orders) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product < b.product
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 5
