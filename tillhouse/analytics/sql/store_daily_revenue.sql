-- uses: silver_transactions, dim_calendar
WITH daily AS (
    SELECT store_id, date_key, count(DISTINCT transaction_id) AS receipts, sum(gross_amount) AS gross
    FROM silver_transactions
    JOIN dim_calendar ON date_key = (transaction_timestamp AT TIME ZONE 'UTC')::DATE
    WHERE store_id IS NOT NULL
    GROUP BY 1, 2
), spans AS (
    SELECT store_id, min(date_key) AS first_day, max(date_key) AS last_day FROM daily GROUP BY 1
)
SELECT store_id, date_key, is_weekend, coalesce(receipts, 0) AS transaction_count,
    coalesce(gross, 0)::BIGINT AS revenue,
    avg(coalesce(gross, 0)) OVER (PARTITION BY store_id ORDER BY date_key ROWS 6 PRECEDING) AS average_7_days
FROM spans
JOIN dim_calendar ON date_key BETWEEN first_day AND last_day
LEFT JOIN daily USING (store_id, date_key)
