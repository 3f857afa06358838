SELECT o.log_partition AS order_partition, o.log_offset AS order_offset,
    c.log_partition AS customer_partition, c.log_offset AS customer_offset,
    order_id, tier AS customer_tier, greatest(o.lag_us, c.lag_us) > 10000000 AS needed_grace
FROM log_orders o
JOIN log_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
WHERE greatest(o.lag_us, c.lag_us) <= 15000000
