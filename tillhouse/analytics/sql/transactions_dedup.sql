SELECT * EXCLUDE (source_file, received_at), first(source_file ORDER BY received_at, source_file) AS source_file,
    min(received_at) AS received_at, count(*) AS copies
FROM pos_transactions
GROUP BY ALL
