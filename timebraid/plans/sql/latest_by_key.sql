SELECT customer_id, arg_max(c.tier, arrival_no) AS tier, arg_max(payload_ts, arrival_no) AS customer_ts,
    arg_max(record_ts, arrival_no) AS record_ts, last(c.tier ORDER BY record_us, arrival_no) AS newest_tier,
    max(record_us) > arg_max(record_us, arrival_no) AS stale
FROM log_customers c
GROUP BY customer_id
