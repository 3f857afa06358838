SELECT log_partition, log_offset, record_ts, customer_id, tier, payload_ts AS customer_ts, time_defaulted
FROM log_customers
