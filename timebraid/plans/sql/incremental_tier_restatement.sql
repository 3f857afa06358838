WITH candidates AS (
    SELECT o.log_partition, o.log_offset, order_id, tier, c.record_us, c.arrival_no,
        CAST(make_timestamp(epoch_us(o.arrival_ts)) AS DATE) AS first_day,
        CAST(make_timestamp(epoch_us(c.arrival_ts)) AS DATE) AS known_on
    FROM log_orders o LEFT JOIN log_customers c ON o.customer_id = c.customer_id AND c.record_us <= o.record_us
)
SELECT log_partition, log_offset, order_id, first_day,
    coalesce(last(tier ORDER BY record_us, arrival_no) FILTER (known_on <= first_day), 'Unknown') AS first_tier,
    coalesce(last(tier ORDER BY record_us, arrival_no), 'Unknown') AS final_tier,
    first_tier <> final_tier AS restated
FROM candidates
GROUP BY log_partition, log_offset, order_id, first_day
