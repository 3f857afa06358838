SELECT o.log_partition AS order_partition, o.log_offset AS order_offset,
    c.log_partition AS customer_partition, c.log_offset AS customer_offset, order_id, tier,
    CAST(make_timestamp(epoch_us(greatest(o.arrival_ts, c.arrival_ts))) AS DATE) AS run_day
FROM log_orders o
JOIN log_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
