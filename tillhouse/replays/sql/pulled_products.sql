-- The product changes that two cursor pulls, at midyear and at the end, get to see.
SELECT * FROM product_catalog
WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    OR updated_at >= (
        SELECT coalesce(max(updated_at), '-infinity') FROM product_catalog
        WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
    )
