WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM pos_transactions
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (source_file, received_at))))
    GROUP BY 1, 2
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE SELECT * EXCLUDE (source_file, received_at) FROM pos_transactions)
)
SELECT column_name, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count, count(value) AS distinct_count,
    min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counted
GROUP BY 1
