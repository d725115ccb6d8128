-- uses: silver_transactions, silver_product
WITH versions AS (
    SELECT *, (lag(end_at) OVER product = start_at AND lag(unit_price) OVER product = unit_price) IS NOT TRUE AS opens
    FROM silver_product
    WHERE unit_price IS NOT NULL
    WINDOW product AS (PARTITION BY product_id ORDER BY start_at)
), periods AS (
    SELECT product_id, unit_price, min(start_at) AS start_at, max(coalesce(end_at, 'infinity')) AS end_at
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY start_at) AS period FROM versions)
    GROUP BY product_id, unit_price, period
), changes AS (
    SELECT earlier.product_id AS id, later.start_at AS changed_at,
        earlier.unit_price AS old_price, later.unit_price AS new_price,
        (SELECT coalesce(min(received_at), 'epoch') FROM pos_transactions) AS first_seen,
        (SELECT coalesce(max(received_at), 'epoch') FROM pos_transactions) AS last_seen,
        earlier.start_at, later.end_at
    FROM periods AS earlier
    JOIN periods AS later ON later.product_id = earlier.product_id AND later.start_at = earlier.end_at
), sides AS (
    SELECT *, greatest(start_at, changed_at - INTERVAL 672 HOUR, first_seen) AS since,
        least(end_at, changed_at + INTERVAL 672 HOUR, last_seen) AS until,
        greatest(epoch_us(least(changed_at, last_seen)) - epoch_us(since), 0) / 86400e6 AS days_before,
        greatest(epoch_us(until) - epoch_us(greatest(changed_at, first_seen)), 0) / 86400e6 AS days_after
    FROM changes
)
SELECT id AS product_id, changed_at, old_price, new_price, days_before, days_after,
    coalesce(sum(quantity) FILTER (transaction_timestamp < changed_at), 0) / nullif(days_before, 0) AS daily_units_before,
    coalesce(sum(quantity) FILTER (transaction_timestamp >= changed_at), 0) / nullif(days_after, 0) AS daily_units_after
FROM sides
LEFT JOIN silver_transactions ON product_id = id AND transaction_timestamp >= since AND transaction_timestamp < until
GROUP BY id, changed_at, old_price, new_price, days_before, days_after
