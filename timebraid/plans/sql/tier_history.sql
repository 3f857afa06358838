WITH counted AS (
    SELECT customer_id, changed_ts, arg_max(tier, change_seq) AS tier
    FROM outbox_changes
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM counted QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY customer_id ORDER BY changed_ts)
)
SELECT customer_id, row_number() OVER periods AS version, tier, changed_ts AS valid_from,
    lead(changed_ts) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY customer_id ORDER BY changed_ts)
