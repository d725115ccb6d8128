-- All sale lines with their numbers and time read, before any rule applies.
SELECT *, quantity::BIGINT * selling_price AS gross_amount,
    upper(replace(trim(opportunity_name, ' '), 'ß', 'SS')) AS match_name
FROM (
    SELECT * EXCLUDE (quantity, selling_price, discount_amount, transaction_timestamp),
        CASE WHEN regexp_full_match(quantity, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(trunc(try_cast(quantity AS DOUBLE)) AS INT) END AS quantity,
        CASE WHEN regexp_full_match(selling_price, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(trunc(try_cast(selling_price AS DOUBLE)) AS INT) END AS selling_price,
        CASE WHEN regexp_full_match(discount_amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(trunc(try_cast(discount_amount AS DOUBLE)) AS INT) END AS discount_amount,
        CASE WHEN regexp_full_match(transaction_timestamp, '(?i)\d\d-[a-z]{3}-\d{4} (0[1-9]|1[0-2])\.\d\d\.\d\d [ap]m')
            THEN try_strptime(transaction_timestamp,
                '%d-%b-%Y %I.%M.%S %p') AT TIME ZONE 'UTC' END AS transaction_timestamp
    FROM pos_transactions
)
