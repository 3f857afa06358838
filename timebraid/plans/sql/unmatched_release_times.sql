WITH on_time AS (SELECT * FROM valid_records WHERE lag_us <= 10000000),
unmatched AS (
    SELECT * FROM on_time r
    ANTI JOIN on_time p
        ON r.customer_id = p.customer_id AND r.is_order = (NOT p.is_order)
        AND abs(r.record_us - p.record_us) <= 10000000
),
first_from AS (
    SELECT DISTINCT record_us, min(arrival_ts) OVER (ORDER BY record_us DESC) AS released_ts FROM valid_records
)
SELECT topic, log_partition, log_offset, released_ts, epoch_us(released_ts) - epoch_us(arrival_ts) AS held_us
FROM unmatched u ASOF LEFT JOIN first_from f ON u.record_us + 10000000 < f.record_us
