WITH RECURSIVE observed AS (
    SELECT from_tier, to_tier, count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS chance
    FROM tier_steps
    WHERE to_tier IS NOT NULL
    GROUP BY from_tier, to_tier
),
chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT from_tier, from_tier, if(count(to_tier) = 0, 1, 0) FROM tier_steps GROUP BY from_tier
),
mix AS (
    SELECT 0 AS step, from_tier AS tier,
        count(*) FILTER (to_tier IS NULL) / (SELECT count(DISTINCT customer_id) FROM tier_steps) AS share
    FROM tier_steps
    GROUP BY from_tier
    UNION ALL
    SELECT step + 1, to_tier, sum(share * chance)
    FROM mix JOIN chances ON tier = from_tier
    WHERE step < 20
    GROUP BY 1, 2
)
SELECT * FROM mix
