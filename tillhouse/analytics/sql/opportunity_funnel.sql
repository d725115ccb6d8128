-- uses: silver_opportunity
SELECT owner_id, deal_size, count(*) FILTER (is_closed IS NOT TRUE) AS open_count,
    count(*) FILTER (is_closed AND is_won) AS won_count,
    count(*) FILTER (is_closed AND is_won IS NOT TRUE) AS lost_count,
    won_count / nullif(won_count + lost_count, 0) AS win_rate,
    coalesce(sum(amount) FILTER (is_closed AND is_won), 0) AS won_amount,
    coalesce(sum(amount * probability / 100) FILTER (is_closed IS NOT TRUE AND amount > 0 AND probability BETWEEN 0
        AND 100), 0)
        AS expected_open_amount
FROM silver_opportunity
WHERE NOT is_deleted
GROUP BY 1, 2
