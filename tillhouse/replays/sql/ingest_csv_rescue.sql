-- uses: sales_file_lines
SELECT file_name, nullif(fields[list_position(header, 'transaction_id')], '') AS transaction_id,
    len(header)::INT AS expected_fields, len(fields)::INT AS found_fields, line AS rescued_data
FROM sales_file_lines
WHERE len(fields) <> len(header)
