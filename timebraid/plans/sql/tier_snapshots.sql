WITH dated AS (
    SELECT *, CAST(make_timestamp(changed_us) AS DATE) AS changed_on FROM outbox_changes WHERE customer_id IS NOT NULL
),
day_ends AS (
    SELECT day, customer_id, last(tier ORDER BY changed_us, change_seq) AS tier
    FROM (SELECT DISTINCT changed_on AS day FROM dated) JOIN dated ON changed_on <= day
    GROUP BY ALL
)
SELECT day, tier, count(*) AS customers FROM day_ends GROUP BY ALL
