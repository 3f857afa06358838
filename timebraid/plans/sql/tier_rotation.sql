SELECT customer_id, r.tier AS old_tier,
    CASE r.tier WHEN 'BRONZE' THEN 'SILVER' WHEN 'SILVER' THEN 'GOLD' ELSE 'BRONZE' END AS tier,
    TIMESTAMPTZ '2024-01-08 00:00:00+00' AS changed_ts
FROM customer_roster r
