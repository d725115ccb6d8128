-- uses: matched_sale_lines
SELECT transaction_id, opportunity_name, product_id, store_id, quantity, selling_price, discount_amount,
    transaction_timestamp, transaction_date, payment_mode, sales_channel, name, stage_name, owner_id, amount,
    customer_id
FROM matched_sale_lines
