SELECT order_seq, change_seq, customer_id, result_ts,
    epoch_us(result_ts) - epoch_us(lag(result_ts) OVER results) AS gap_us
FROM (SELECT *, greatest(created_ts, changed_ts) AS result_ts FROM windowed_orders WHERE change_seq IS NOT NULL)
WINDOW results AS (PARTITION BY customer_id ORDER BY result_ts, order_seq, change_seq)
