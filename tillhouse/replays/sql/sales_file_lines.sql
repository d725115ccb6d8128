-- The non-blank lines of all sales files, split into fields, each with its file's header.
WITH numbered AS (
    SELECT file_name, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines FROM pos_files)
), split AS (
    SELECT *,
        list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM numbered
    WHERE regexp_matches(line, '\S')
)
SELECT *, line_no = min(line_no) OVER file AS is_header,
    list_transform(arg_min(fields, line_no) OVER file, lambda name: lower(name)) AS header
FROM split
WINDOW file AS (PARTITION BY file_name)
