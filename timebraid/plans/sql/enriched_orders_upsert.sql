SELECT order_id, o.customer_id, coalesce(tier, 'Unknown') AS customer_tier, product_id, amount,
    o.payload_ts AS order_ts, count(*) OVER (PARTITION BY order_id) AS results
FROM log_orders o
LEFT JOIN log_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY o.arrival_no DESC, c.arrival_no DESC) = 1
