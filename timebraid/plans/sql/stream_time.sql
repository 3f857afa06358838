SELECT topic, log_partition, log_offset, record_ts,
    max(record_ts) OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS stream_ts,
    epoch_us(stream_ts) - epoch_us(record_ts) AS behind_us
FROM envelopes
