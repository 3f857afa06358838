SELECT customer_id, tier, payload_ts AS customer_ts, record_ts, count(*) OVER (PARTITION BY customer_id) AS versions
FROM log_customers
QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY customer_id)
