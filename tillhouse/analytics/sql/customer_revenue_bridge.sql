-- uses: fact_sales
WITH monthly AS (
    SELECT customer_id, date_trunc('month', transaction_date)::DATE AS month_start,
        coalesce(sum(quantity::BIGINT * selling_price), 0) AS revenue,
        row_number() OVER (PARTITION BY customer_id ORDER BY month_start) = 1 AS is_first
    FROM fact_sales
    WHERE transaction_date IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT coalesce(this.month_start, last.month_start + INTERVAL 1 MONTH) AS month_start,
        coalesce(this.customer_id, last.customer_id) IS NOT NULL AS known, this.revenue, this.is_first, last.revenue AS was
    FROM monthly AS this
    FULL JOIN monthly AS last
        ON this.customer_id IS NOT DISTINCT FROM last.customer_id AND this.month_start = last.month_start + INTERVAL 1 MONTH
)
SELECT strftime(month_start, '%Y-%m') AS year_month,
    sum(if(known AND is_first, revenue, 0))::BIGINT AS new_revenue,
    sum(if(known AND NOT is_first AND was IS NULL, revenue, 0))::BIGINT AS returning_revenue,
    sum(if(known AND revenue > was, revenue - was, 0))::BIGINT AS grown_revenue,
    sum(if(known AND revenue < was, revenue - was, 0))::BIGINT AS shrunk_revenue,
    sum(if(known AND revenue IS NULL, -was, 0))::BIGINT AS lost_revenue,
    sum(if(known, 0, coalesce(revenue, 0) - coalesce(was, 0)))::BIGINT AS unattributed_revenue,
    sum(coalesce(revenue, 0) - coalesce(was, 0))::BIGINT AS revenue_change
FROM compared
WHERE month_start <= (SELECT max(month_start) FROM monthly)
GROUP BY 1
