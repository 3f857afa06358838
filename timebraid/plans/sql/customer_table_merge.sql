SELECT customer_id, coalesce(c.tier, r.tier) AS tier, coalesce(payload_ts, updated_ts) AS updated_ts,
    CASE
        WHEN r.updated_ts IS NULL THEN 'inserted'
        WHEN c.tier IS NULL THEN 'kept'
        WHEN c.tier = r.tier THEN 'refreshed'
        ELSE 'updated'
    END AS action
FROM customer_roster r
FULL JOIN (
    SELECT * FROM log_customers QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY customer_id)
) c USING (customer_id)
