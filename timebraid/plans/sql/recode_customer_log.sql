SELECT log_partition, log_offset, msg_key,
    CASE WHEN reason IS NULL THEN printf(
        '{"customerId":%s,"tier":%s,"timestamp":%s}',
        to_json(customer_id)::VARCHAR, to_json(tier)::VARCHAR, payload_s::VARCHAR
    ) END AS msg_value
FROM decoded
WHERE NOT is_order AND coalesce(reason, 'null_value') = 'null_value'
