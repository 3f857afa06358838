SELECT topic, log_partition, count(*) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    last_offset - first_offset + 1 - records AS missing_offsets,
    count(reason) AS invalid,
    count(*) FILTER (reason IS NULL AND msg_key IS DISTINCT FROM if(is_order, order_id, customer_id)) AS wrong_keys,
    records - count(DISTINCT (msg_key, msg_value, record_ts)) AS resent
FROM decoded
GROUP BY topic, log_partition
