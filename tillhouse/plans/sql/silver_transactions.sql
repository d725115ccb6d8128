-- uses: typed_sale_lines
SELECT transaction_id, opportunity_name, product_id, store_id, quantity, selling_price, gross_amount,
    discount_amount, transaction_timestamp, payment_mode, sales_channel
FROM typed_sale_lines
WHERE transaction_id IS NOT NULL
