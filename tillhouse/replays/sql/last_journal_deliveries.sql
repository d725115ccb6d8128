-- Each journal line as it was delivered last.
SELECT * FROM pos_journal
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, line_no ORDER BY delivery_no DESC) = 1
