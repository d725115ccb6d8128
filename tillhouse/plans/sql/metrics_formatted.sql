-- uses: sales_star
WITH totals AS (
    SELECT year, product_category, sum(gross_amount) AS revenue, sum(discount_amount) AS discount,
        sum(quantity) AS units,
        count(DISTINCT transaction_id) AS receipts, count(DISTINCT customer_id) AS customers
    FROM sales_star
    GROUP BY 1, 2
), rounded AS (
    SELECT *, ((200 * abs(revenue) + receipts) // (2 * receipts))::BIGINT AS cents FROM totals
)
SELECT year, product_category,
    if(revenue < 0, '-', '') || format('${:,}.00', abs(revenue)::BIGINT) AS total_revenue,
    if(discount < 0, '-', '') || format('${:,}.00', abs(discount)::BIGINT) AS total_discount,
    format('{:,}', receipts) AS transaction_count,
    if(revenue < 0 AND cents > 0, '-', '')
        || format('${:,}.{:02d}', cents // 100, cents % 100) AS avg_transaction_value,
    format('{:,}', units::BIGINT) AS total_quantity,
    format('{:,}', customers) AS unique_customers
FROM rounded
