WITH first_run AS (
    SELECT max(record_us) AS last_us FROM valid_records WHERE record_us < epoch_us(TIMESTAMP '2024-01-04')
)
SELECT o.log_partition AS order_partition, o.log_offset AS order_offset,
    c.log_partition AS customer_partition, c.log_offset AS customer_offset,
    coalesce(o.customer_id, c.customer_id) AS customer_id,
    CASE WHEN order_id IS NULL THEN 'CUSTOMER_ONLY' WHEN tier IS NULL THEN 'ORDER_ONLY' ELSE 'BOTH' END AS match_kind,
    -- A pair is written at once, and an unmatched record when stream time is over two windows past it.
    if(greatest(o.record_us, c.record_us) + if(match_kind = 'BOTH', 0, 20000001) <= (FROM first_run), 1, 2) AS run_no
FROM log_orders o
FULL JOIN log_customers c ON o.customer_id = c.customer_id AND abs(o.record_us - c.record_us) <= 10000000
