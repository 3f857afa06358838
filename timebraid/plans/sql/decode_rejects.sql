SELECT topic, log_partition, log_offset, msg_key, msg_value, reason
FROM decoded
WHERE reason IS NOT NULL
