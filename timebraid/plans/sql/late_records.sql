SELECT topic, log_partition, log_offset, customer_id, record_ts, stream_ts, lag_us - 10000000 AS grace_needed_us
FROM valid_records
WHERE lag_us > 10000000
