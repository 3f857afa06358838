WITH RECURSIVE timed AS (
    SELECT *, max(record_us) OVER (PARTITION BY customer_id ORDER BY arrival_no) AS own_stream_us FROM log_orders
),
-- If a window opened at a value of stream time, the next would open at the first value past its end.
successors AS MATERIALIZED (
    SELECT DISTINCT a.customer_id, a.own_stream_us AS anchor_us, b.own_stream_us AS next_us
    FROM timed a ASOF JOIN timed b ON a.customer_id = b.customer_id AND a.own_stream_us + 4000000 < b.own_stream_us
),
anchors AS (
    SELECT customer_id, min(own_stream_us) AS anchor_us FROM timed GROUP BY customer_id
    UNION ALL
    SELECT customer_id, next_us FROM successors JOIN anchors USING (customer_id, anchor_us)
)
SELECT log_partition, log_offset, o.customer_id, record_ts,
    CASE
        WHEN record_us = anchor_us AND arrival_no = min(arrival_no) OVER (PARTITION BY o.customer_id, record_us)
            THEN 'opened'
        WHEN record_us <= anchor_us + 4000000 AND own_stream_us <= anchor_us + 5000000 THEN 'joined'
        ELSE 'dropped'
    END AS status,
    CASE WHEN status <> 'dropped' THEN record_ts - to_microseconds(record_us - anchor_us) END AS anchor_ts
FROM timed o ASOF LEFT JOIN anchors a ON o.customer_id = a.customer_id AND record_us >= anchor_us
