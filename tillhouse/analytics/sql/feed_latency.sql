-- uses: typed_sale_lines
WITH arrivals (feed, received_at, happened_at) AS (
    SELECT 'pos_transactions', received_at, transaction_timestamp FROM typed_sale_lines
    UNION ALL SELECT 'crm_accounts', received_at, lastmodifieddate FROM crm_accounts
    UNION ALL SELECT 'crm_opportunities', received_at, lastmodifieddate FROM crm_opportunities
    UNION ALL SELECT 'product_catalog', received_at, updated_at FROM product_catalog
    UNION ALL SELECT 'inventory_updates', received_at, last_stock_update FROM inventory_updates
)
SELECT feed, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received_month, count(*) AS row_count,
    count(*) FILTER (days < 0) AS ahead_of_arrival, count(*) FILTER (days > 2) AS over_2_days,
    count(*) FILTER (days > 7) AS over_7_days, count(*) FILTER (days > 30) AS over_30_days, max(days) AS max_days
FROM (SELECT *, (epoch_us(received_at) - epoch_us(happened_at)) / 86400e6 AS days FROM arrivals)
GROUP BY 1, 2
