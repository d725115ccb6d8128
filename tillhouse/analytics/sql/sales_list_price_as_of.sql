-- uses: silver_transactions, silver_product
SELECT transaction_id, line.product_id, transaction_timestamp, quantity, selling_price, start_at AS version_start,
    unit_price AS list_price, product_segment, (selling_price - unit_price)::DECIMAL(19, 2) AS price_gap
FROM silver_transactions AS line
LEFT JOIN silver_product AS listed ON listed.product_id = line.product_id
    AND transaction_timestamp >= start_at AND transaction_timestamp < coalesce(end_at, 'infinity')
