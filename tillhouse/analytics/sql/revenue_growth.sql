-- uses: sales_star
WITH monthly AS (
    SELECT product_category, year_month, year, year * 12 + month AS n, sum(gross_amount)::BIGINT AS revenue
    FROM sales_star
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT this.product_category, this.year_month, this.revenue AS total_revenue,
    month_ago.revenue AS previous_month_revenue, year_ago.revenue AS previous_year_revenue,
    (this.revenue - month_ago.revenue) / nullif(abs(month_ago.revenue), 0) AS month_growth,
    (this.revenue - year_ago.revenue) / nullif(abs(year_ago.revenue), 0) AS year_growth,
    sum(this.revenue) OVER (PARTITION BY this.product_category, this.year ORDER BY this.n)::BIGINT AS ytd_revenue
FROM monthly AS this
LEFT JOIN monthly AS month_ago
    ON month_ago.product_category IS NOT DISTINCT FROM this.product_category AND month_ago.n = this.n - 1
LEFT JOIN monthly AS year_ago
    ON year_ago.product_category IS NOT DISTINCT FROM this.product_category AND year_ago.n = this.n - 12
