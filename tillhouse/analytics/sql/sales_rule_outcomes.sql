-- Whether each sale line meets each rule.
-- uses: typed_sale_lines
SELECT received_at, transaction_id IS NOT NULL AS "non-null transaction_id",
    product_id IS NOT NULL AS "non-null product_id", quantity > 0 AS "valid quantity",
    selling_price >= 0 AS "valid selling_price", discount_amount >= 0 AS "valid discount_amount",
    payment_mode IN ('UPI', 'Card', 'Cash', 'Net Banking') AS "valid payment_mode"
FROM typed_sale_lines
