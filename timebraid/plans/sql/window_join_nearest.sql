SELECT order_seq, change_seq, customer_tier, changed_us - created_us AS distance_us
FROM windowed_orders
QUALIFY row_number() OVER (PARTITION BY order_seq ORDER BY abs(distance_us), changed_us, change_seq DESC) = 1
