-- Unit prices are summed in units of 1e-15, each rounded up, so that a mean of exactly half a cent rounds up.
SELECT product_key,
    ((sum(unit_price) // count(unit_price) + 5_000_000_000_000) // 10_000_000_000_000) / 100 AS avg_selling_price
FROM (
    SELECT product_key,
        (sales_amount::HUGEINT * 1_000_000_000_000_000 + quantity - 1) // nullif(quantity, 0) AS unit_price
    FROM dated_sales)
GROUP BY product_key
