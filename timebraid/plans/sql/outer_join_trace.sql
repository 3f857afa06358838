SELECT o.log_partition AS order_partition, o.log_offset AS order_offset,
    c.log_partition AS customer_partition, c.log_offset AS customer_offset,
    printf(
        '[consumer join][%d] %s customerId: %s',
        floor(coalesce(o.payload_s, c.payload_s))::BIGINT,
        CASE WHEN order_id IS NULL THEN 'CUSTOMER_ONLY' WHEN tier IS NULL THEN 'ORDER_ONLY' ELSE 'BOTH' END,
        coalesce(o.customer_id, c.customer_id)
    ) AS line
FROM log_orders o
FULL JOIN log_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
