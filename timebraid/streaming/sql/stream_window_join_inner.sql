SELECT order_id AS msg_key, order_id, o.customer_id, tier AS customer_tier, product_id, amount, o.payload_ts AS order_ts
FROM on_time_orders o
JOIN on_time_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
