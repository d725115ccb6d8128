-- uses: silver_transactions, dim_product
WITH centred AS (
    SELECT category, product_id, ln(selling_price) - avg(ln(selling_price)) OVER product AS x,
        ln(quantity) - avg(ln(quantity)) OVER product AS y,
        selling_price > min(selling_price) OVER product AS price_varies
    FROM silver_transactions
    JOIN dim_product USING (product_id)
    WHERE quantity > 0 AND selling_price > 0
    WINDOW product AS (PARTITION BY product_id)
)
SELECT category AS product_category, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
    CASE WHEN bool_or(price_varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred
GROUP BY 1
