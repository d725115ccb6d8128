-- The sales feed together with the records of the sales files.
-- uses: ingest_csv_incremental
SELECT * FROM pos_transactions
UNION ALL BY NAME
SELECT * RENAME (file_name AS source_file) FROM ingest_csv_incremental
