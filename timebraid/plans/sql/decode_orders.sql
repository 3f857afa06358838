SELECT log_partition, log_offset, record_ts, order_id, customer_id, product_id, amount,
    payload_ts AS order_ts, time_defaulted
FROM log_orders
