-- uses: sales_matched_at_midyear, matched_sale_lines
WITH states AS (
    SELECT customer_id, stage_name, gross_amount, false AS repaired FROM sales_matched_at_midyear
    UNION ALL
    SELECT customer_id, stage_name, gross_amount, true FROM matched_sale_lines
    WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT customer_id, stage_name, count(*) FILTER (NOT repaired) AS rows_before, count(*) FILTER (repaired) AS rows_after,
    coalesce(sum(gross_amount) FILTER (NOT repaired), 0)::BIGINT AS revenue_before,
    coalesce(sum(gross_amount) FILTER (repaired), 0)::BIGINT AS revenue_after
FROM states
GROUP BY 1, 2
HAVING rows_before <> rows_after OR revenue_before <> revenue_after
