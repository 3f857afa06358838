WITH kept_at AS (
    SELECT topic, greatest(0, (lag_us + 999999) // 1000000 - 10) AS grace_s,
        count(*) OVER (PARTITION BY topic ORDER BY grace_s) AS kept, count(*) OVER (PARTITION BY topic) AS records
    FROM valid_records
)
SELECT topic, target_permille, records, min(grace_s) AS grace_s, min(kept) AS kept
FROM (SELECT *, unnest([900, 950, 990, 999, 1000]) AS target_permille FROM kept_at)
WHERE kept * 1000 >= records * target_permille
GROUP BY ALL
