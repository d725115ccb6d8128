-- uses: sales_file_lines
WITH cells AS (
    SELECT file_name, received_at, is_header, unnest(header) AS column_name, nullif(unnest(fields), '') AS value
    FROM sales_file_lines
)
SELECT column_name, first(file_name ORDER BY received_at, file_name) AS first_file,
    count(DISTINCT file_name) AS file_count,
    count(value) FILTER (NOT is_header) AS filled_rows,
    (SELECT count(*) FROM sales_file_lines WHERE NOT is_header) - count(value) FILTER (NOT is_header) AS null_rows,
    count(DISTINCT value) FILTER (NOT is_header) AS distinct_values
FROM cells
WHERE column_name <> ''
GROUP BY column_name
