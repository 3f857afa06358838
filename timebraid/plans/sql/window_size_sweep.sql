WITH pairs AS (
    SELECT order_seq, change_seq, abs(created_us - changed_us) AS distance_us
    FROM outbox_orders JOIN outbox_changes USING (customer_id)
)
SELECT window_s, count(order_seq) AS pairs,
    count(DISTINCT order_seq) AS matched_orders, count(DISTINCT change_seq) AS matched_changes,
    (SELECT count(*) FROM outbox_orders) - matched_orders AS unmatched_orders,
    (SELECT count(*) FROM outbox_changes) - matched_changes AS unmatched_changes
FROM (SELECT unnest([1, 5, 10, 60, 3600, 36000]) AS window_s)
LEFT JOIN pairs ON distance_us <= window_s::BIGINT * 1000000
GROUP BY window_s
