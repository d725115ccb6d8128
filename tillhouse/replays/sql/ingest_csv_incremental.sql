-- uses: sales_file_lines
SELECT file_name,
    nullif(fields[list_position(header, 'transaction_id')], '') AS transaction_id,
    nullif(fields[list_position(header, 'opportunity_name')], '') AS opportunity_name,
    nullif(fields[list_position(header, 'product_id')], '') AS product_id,
    nullif(fields[list_position(header, 'store_id')], '') AS store_id,
    nullif(fields[list_position(header, 'quantity')], '') AS quantity,
    nullif(fields[list_position(header, 'selling_price')], '') AS selling_price,
    nullif(fields[list_position(header, 'discount_amount')], '') AS discount_amount,
    nullif(fields[list_position(header, 'transaction_timestamp')], '') AS transaction_timestamp,
    nullif(fields[list_position(header, 'payment_mode')], '') AS payment_mode,
    nullif(fields[list_position(header, 'sales_channel')], '') AS sales_channel
FROM sales_file_lines
WHERE NOT is_header
