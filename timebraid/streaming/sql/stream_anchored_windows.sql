WITH RECURSIVE timed AS (
    SELECT *, max(record_us) OVER (PARTITION BY customer_id ORDER BY arrival_no) AS own_stream_us FROM log_orders
),
-- If a window opened at a value of stream time, the next would open at the first value past its end.
successors AS MATERIALIZED (
    SELECT DISTINCT a.customer_id, a.own_stream_us AS anchor_us, b.own_stream_us AS next_us
    FROM timed a ASOF JOIN timed b ON a.customer_id = b.customer_id AND a.own_stream_us + 5000000 < b.own_stream_us
),
anchors AS (
    SELECT customer_id, min(own_stream_us) AS anchor_us FROM timed GROUP BY customer_id
    UNION ALL
    SELECT customer_id, next_us FROM successors JOIN anchors USING (customer_id, anchor_us)
)
SELECT o.customer_id, min(record_ts) AS anchor_ts, count(*) AS orders, max(record_ts) AS last_ts,
    sum(amount) AS total_amount
FROM timed o ASOF JOIN anchors a ON o.customer_id = a.customer_id AND own_stream_us >= anchor_us
WHERE record_us >= anchor_us
GROUP BY o.customer_id, anchor_us
