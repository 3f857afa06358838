SELECT log_partition, log_offset, record_ts, order_id, customer_id
FROM log_orders
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY msg_key, msg_value, record_ts)
