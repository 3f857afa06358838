SELECT change_seq, c.customer_id, tier,
    count(*) FILTER (created_us < changed_us) AS orders_before,
    count(*) FILTER (created_us >= changed_us) AS orders_after,
    coalesce(sum(finite_amount) FILTER (created_us < changed_us), 0) AS spend_before,
    coalesce(sum(finite_amount) FILTER (created_us >= changed_us), 0) AS spend_after
FROM outbox_changes c
LEFT JOIN outbox_orders o ON o.customer_id = c.customer_id AND abs(created_us - changed_us) <= 86400000000
WHERE c.customer_id IS NOT NULL
GROUP BY 1, 2, 3
