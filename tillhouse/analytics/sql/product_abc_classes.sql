-- uses: matched_sale_lines
WITH ranked AS (
    SELECT product_id, sum(gross_amount) AS revenue, row_number() OVER best_first AS revenue_rank,
        sum(sum(gross_amount)) OVER best_first AS running, sum(sum(gross_amount)) OVER () AS total
    FROM matched_sale_lines
    WHERE product_id IS NOT NULL
    GROUP BY 1
    HAVING sum(gross_amount) > 0
    WINDOW best_first AS (ORDER BY sum(gross_amount) DESC, product_id)
)
SELECT product_id, revenue::BIGINT AS total_revenue, revenue_rank, running::BIGINT AS cumulative_revenue,
    running / total AS cumulative_share,
    CASE WHEN 100 * (running - revenue) < 80 * total THEN 'A'
        WHEN 100 * (running - revenue) < 95 * total THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
