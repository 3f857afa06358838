SELECT log_partition, log_offset, order_id, customer_id, coalesce(o.tier, r.tier, 'Unknown') AS customer_tier,
    CASE WHEN o.tier IS NOT NULL THEN 'log' WHEN r.tier IS NOT NULL THEN 'roster' ELSE 'none' END AS tier_source
FROM live_orders o LEFT JOIN customer_roster r USING (customer_id)
