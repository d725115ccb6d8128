-- uses: fact_sales
WITH lines AS (
    SELECT *, sum(quantity) OVER so_far AS balance, max(selling_price) FILTER (quantity > 0) OVER so_far AS paid
    FROM fact_sales
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND transaction_timestamp IS NOT NULL
    WINDOW so_far AS (PARTITION BY customer_id, product_id ORDER BY transaction_timestamp)
)
SELECT customer_id, product_id, transaction_timestamp AS returned_at, -sum(quantity)::BIGINT AS returned_units,
    (balance + returned_units)::BIGINT AS units_held, max(selling_price) AS refund_price, paid AS highest_price_paid
FROM lines
WHERE quantity < 0
GROUP BY customer_id, product_id, transaction_timestamp, balance, paid
HAVING balance < 0 OR refund_price > paid
