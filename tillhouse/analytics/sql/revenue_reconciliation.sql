-- uses: matched_sale_lines
WITH lines AS (
    SELECT source_file, count(*) AS bronze_rows, count(transaction_id) AS silver_rows,
        count(transaction_id) FILTER (gross_amount IS NULL) AS unpriced_rows,
        sum(gross_amount) FILTER (transaction_id IS NOT NULL) AS revenue
    FROM typed_sale_lines
    GROUP BY 1
), facts AS (
    SELECT source_file, count(*) FILTER (opportunity_id IS NULL) AS unmatched, count(*) AS n,
        sum(gross_amount) AS revenue
    FROM matched_sale_lines
    GROUP BY 1
)
SELECT source_file, bronze_rows, bronze_rows - silver_rows AS dropped_rows, silver_rows, unpriced_rows,
    coalesce(unmatched, 0) AS unmatched_rows, coalesce(n, 0) AS fact_rows,
    coalesce(lines.revenue, 0)::BIGINT AS silver_revenue, coalesce(facts.revenue, 0)::BIGINT AS fact_revenue
FROM lines
LEFT JOIN facts USING (source_file)
