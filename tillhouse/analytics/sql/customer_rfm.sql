-- uses: matched_sale_lines
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY transaction_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (
    SELECT customer_id, (DATE '2027-01-01' - max(transaction_date))::INT AS recency_days,
        count(DISTINCT transaction_id) AS transaction_count, coalesce(sum(gross_amount), 0)::BIGINT AS revenue
    FROM matched_sale_lines
    WHERE customer_id IS NOT NULL AND transaction_date < DATE '2027-01-01'
    GROUP BY 1
)
