SELECT log_partition, log_offset,
    printf('[consumer join][%d] customerId: %s, orderId: %s, tier: %s',
        floor(payload_s)::BIGINT, customer_id, order_id, coalesce(tier, 'Unknown')) AS line
FROM live_orders
