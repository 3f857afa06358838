WITH firsts AS (
    SELECT customer_id, first(tier ORDER BY changed_us, change_seq DESC) AS first_tier, min(changed_us) AS first_us
    FROM outbox_changes
    GROUP BY customer_id
)
SELECT order_seq, customer_id,
    CASE WHEN customer_id IS NULL THEN 'no_customer_id' WHEN first_us IS NULL THEN 'never_known' ELSE 'known_later' END
        AS reason,
    coalesce(first_tier, 'Unknown') AS repaired_tier,
    first_us - created_us AS wait_us
FROM tiered_orders LEFT JOIN firsts USING (customer_id)
WHERE tier IS NULL
