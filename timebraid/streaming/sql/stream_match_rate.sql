SELECT coalesce(o.record_hour, c.record_hour) AS hour_start,
    CASE WHEN order_id IS NULL THEN 'CUSTOMER_ONLY' WHEN tier IS NULL THEN 'ORDER_ONLY' ELSE 'BOTH' END AS match_kind,
    count(*) AS results
FROM log_orders o
FULL JOIN log_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
GROUP BY 1, 2
