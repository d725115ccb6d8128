-- feeds: pos_transactions = last_journal_deliveries
-- uses: typed_sale_lines
SELECT sale.transaction_id, sale.line_no, sale.product_id, sale.transaction_timestamp, sale.quantity,
    sale.gross_amount,
    coalesce(-sum(refund.quantity), 0)::BIGINT AS returned_quantity,
    coalesce(-sum(refund.gross_amount), 0)::BIGINT AS refunded_amount,
    sale.quantity - returned_quantity AS net_quantity, sale.gross_amount - refunded_amount AS net_amount
FROM (FROM typed_sale_lines WHERE (quantity < 0) IS NOT TRUE) AS sale
LEFT JOIN (FROM typed_sale_lines WHERE quantity < 0) AS refund
    ON refund.original_transaction_id = sale.transaction_id
    AND refund.original_line_no = sale.line_no AND refund.product_id = sale.product_id
GROUP BY 1, 2, 3, 4, 5, 6
