SELECT order_id AS msg_key, order_id, customer_id, tier AS customer_tier, product_id, amount, payload_ts AS order_ts
FROM live_orders
WHERE tier IS NOT NULL
