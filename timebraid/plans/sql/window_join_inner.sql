SELECT order_seq, change_seq, customer_id, customer_tier, product_id, amount, created_ts
FROM windowed_orders
WHERE change_seq IS NOT NULL
