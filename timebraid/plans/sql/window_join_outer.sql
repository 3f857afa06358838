SELECT order_seq, change_seq,
    CASE WHEN order_seq IS NULL THEN 'CUSTOMER_ONLY' WHEN change_seq IS NULL THEN 'ORDER_ONLY' ELSE 'BOTH' END
        AS match_kind,
    CASE WHEN order_seq IS NULL THEN c.customer_id ELSE o.customer_id END AS customer_id,
    coalesce(created_ts, changed_ts) AS event_ts,
    CASE WHEN order_seq IS NOT NULL THEN struct_pack(o.customer_id, product_id, amount, created_ts) END AS order_record,
    CASE WHEN change_seq IS NOT NULL THEN struct_pack(c.customer_id, tier, changed_ts) END AS customer_record
FROM outbox_orders o
FULL JOIN outbox_changes c ON o.customer_id = c.customer_id AND abs(created_us - changed_us) <= 10000000
