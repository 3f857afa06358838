SELECT log_partition, log_offset, customer_id, record_ts,
    lag(tier) OVER (PARTITION BY customer_id ORDER BY arrival_no) AS old_tier, tier AS new_tier
FROM log_customers
QUALIFY old_tier IS DISTINCT FROM new_tier
