-- uses: sales_rule_outcomes
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, rule_name,
    count(*) FILTER (passed) AS passed_rows, count(*) FILTER (passed IS NOT TRUE) AS failed_rows
FROM sales_rule_outcomes UNPIVOT INCLUDE NULLS (passed FOR rule_name IN (COLUMNS(* EXCLUDE (received_at))))
GROUP BY 1, 2
