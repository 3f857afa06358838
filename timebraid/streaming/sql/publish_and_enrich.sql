SELECT printf('ORD%06d', order_seq) AS msg_key, msg_key AS order_id, customer_id, customer_tier, product_id, amount,
    created_ts AS order_ts
FROM tiered_orders
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND finite_amount IS NOT NULL
