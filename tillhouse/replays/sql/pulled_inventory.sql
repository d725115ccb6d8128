-- The stock updates that two cursor pulls, at midyear and at the end, get to see.
SELECT * FROM inventory_updates
WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    OR last_stock_update >= (
        SELECT coalesce(max(last_stock_update), '-infinity') FROM inventory_updates
        WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    )
