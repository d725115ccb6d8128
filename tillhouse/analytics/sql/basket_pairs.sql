-- uses: silver_transactions
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT transaction_id, product_id FROM silver_transactions
        WHERE product_id IS NOT NULL AND quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) * (SELECT count(DISTINCT transaction_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a
JOIN contents AS b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
