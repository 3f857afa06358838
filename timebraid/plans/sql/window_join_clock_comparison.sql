SELECT o.log_partition AS order_partition, o.log_offset AS order_offset,
    c.log_partition AS customer_partition, c.log_offset AS customer_offset,
    if(abs(c.record_us - o.record_us) <= 10000000, 'record', 'payload') AS matches_on,
    c.record_us - o.record_us AS record_gap_us, c.payload_us - o.payload_us AS payload_gap_us
FROM log_orders o JOIN log_customers c USING (customer_id)
WHERE (abs(record_gap_us) <= 10000000) <> (abs(payload_gap_us) <= 10000000)
