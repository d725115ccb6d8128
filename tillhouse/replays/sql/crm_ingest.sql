-- uses: bronze_account, bronze_opportunity
SELECT 'account' AS source_table, id, name, delivery_no, start_at, end_at FROM bronze_account
UNION ALL
SELECT 'opportunity', id, name, delivery_no, lastmodifieddate, NULL FROM bronze_opportunity
