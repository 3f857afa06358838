SELECT o.log_partition, o.log_offset, order_id, coalesce(tier, 'Unknown') AS customer_tier,
    c.record_ts AS tier_record_ts
FROM log_orders o
LEFT JOIN log_customers c
    ON o.customer_id = c.customer_id AND c.record_us <= o.record_us
    AND epoch_us(c.arrival_ts) <= epoch_us(o.arrival_ts) + 60000000
QUALIFY row_number() OVER (PARTITION BY o.arrival_no ORDER BY c.record_us DESC, c.arrival_no DESC) = 1
