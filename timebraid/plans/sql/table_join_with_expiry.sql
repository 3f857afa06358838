SELECT order_seq,
    CASE WHEN created_us - changed_us <= 86400000000 THEN tier ELSE 'Unknown' END AS customer_tier,
    CASE WHEN tier IS NULL THEN 'none' WHEN created_us - changed_us <= 86400000000 THEN 'fresh' ELSE 'expired' END
        AS status,
    created_us - changed_us AS tier_age_us
FROM tiered_orders
