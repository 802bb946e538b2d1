WITH threshold AS (SELECT greatest(5, count(DISTINCT basket) / 10000) FROM order_products),
twos AS (
    SELECT basket, [a.product, b.product] AS members, count(*) OVER (PARTITION BY members) AS orders
    FROM order_products a JOIN order_products b USING (basket)
    WHERE a.product < b.product
    QUALIFY orders >= (FROM threshold)),
threes AS (
    SELECT basket, s.members || [product] AS grown, count(*) OVER (PARTITION BY grown) AS support
    FROM twos s JOIN order_products USING (basket)
    WHERE product > s.members[-1]
    QUALIFY support >= (FROM threshold)),
fours AS (
    SELECT grown || [product], count(*)
    FROM threes JOIN order_products USING (basket)
    WHERE product > grown[-1]
    GROUP BY ALL
    HAVING count(*) >= (FROM threshold))
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3, members[4] AS product_4,
    len(members)::INT AS set_size, orders AS order_count
FROM (SELECT members, orders FROM twos UNION SELECT grown, support FROM threes UNION SELECT * FROM fours)
