SELECT customer_tier AS tier_then, coalesce(final_tier, 'Unknown') AS tier_now,
    count(*) AS orders, coalesce(sum(finite_amount), 0) AS revenue
FROM tiered_orders
LEFT JOIN (
    SELECT customer_id, last(tier ORDER BY changed_us, change_seq) AS final_tier
    FROM outbox_changes
    GROUP BY customer_id
) USING (customer_id)
GROUP BY 1, 2
