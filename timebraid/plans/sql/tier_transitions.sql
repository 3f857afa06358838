SELECT from_tier, to_tier, count(*) AS moves, count(DISTINCT customer_id) AS customers, avg(gap_us) / 1e6 AS mean_gap_s,
    to_tier = CASE from_tier WHEN 'BRONZE' THEN 'SILVER' WHEN 'SILVER' THEN 'GOLD' ELSE 'BRONZE' END AS follows_rotation
FROM tier_steps
WHERE to_tier IS NOT NULL
GROUP BY from_tier, to_tier
