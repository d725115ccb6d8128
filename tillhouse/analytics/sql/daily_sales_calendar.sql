-- uses: dim_calendar, matched_sale_lines
SELECT dim_calendar.*, coalesce(sum(gross_amount), 0)::BIGINT AS total_revenue,
    count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT customer_id) AS unique_customers
FROM dim_calendar
LEFT JOIN matched_sale_lines ON transaction_date = date_key
GROUP BY ALL
