-- uses: typed_sale_lines, deals_by_name
SELECT match_name, if(deals IS NULL, 'unmatched', 'ambiguous') AS status, coalesce(deals, 0) AS opportunity_count,
    coalesce(accounts, 0) AS customer_count, count(*) AS sale_rows, coalesce(sum(gross_amount), 0)::BIGINT AS revenue,
    coalesce(revenue * (deals - 1), 0) AS extra_revenue
FROM typed_sale_lines
LEFT JOIN deals_by_name USING (match_name)
WHERE transaction_id IS NOT NULL AND deals IS DISTINCT FROM 1
GROUP BY match_name, deals, accounts
