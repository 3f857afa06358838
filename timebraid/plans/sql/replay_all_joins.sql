WITH windowed AS (
    SELECT order_id, coalesce(o.customer_id, c.customer_id) AS customer_id, tier, amount
    FROM log_orders o
    FULL JOIN log_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
),
messages AS (
    SELECT 'stream-stream-outer' AS job, customer_id AS msg_key, tier, amount FROM windowed
    UNION ALL SELECT 'stream-stream-left', order_id, tier, amount FROM windowed WHERE order_id IS NOT NULL
    UNION ALL SELECT 'stream-stream-inner', order_id, tier, amount FROM windowed
        WHERE order_id IS NOT NULL AND tier IS NOT NULL
    UNION ALL SELECT 'stream-table-left', order_id, tier, amount FROM dated_orders
    UNION ALL SELECT 'stream-table-inner', order_id, tier, amount FROM dated_orders WHERE tier IS NOT NULL
)
SELECT 'customer-orders-' || job AS job_name, coalesce(tier, 'Unknown') AS tier,
    count(*) AS results, count(DISTINCT msg_key) AS distinct_keys, coalesce(sum(amount), 0) AS total_amount
FROM messages
GROUP BY 1, 2
