SELECT coalesce(o.customer_id, c.customer_id) AS msg_key,
    order_id, o.customer_id AS order_customer_id, product_id, amount, o.payload_ts AS order_ts,
    c.customer_id, tier, c.payload_ts AS customer_ts
FROM on_time_orders o
FULL JOIN on_time_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
