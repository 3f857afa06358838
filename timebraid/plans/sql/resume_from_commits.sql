SELECT log_partition, log_offset, order_id, customer_id, coalesce(tier, 'Unknown') AS customer_tier
FROM live_orders
LEFT JOIN (SELECT * FROM last_commits WHERE job_name = 'customer-orders-stream-table-left') USING (topic, log_partition)
WHERE coalesce(log_offset >= next_offset, true)
