SELECT record_hour AS hour_start, coalesce(tier, 'Unknown') AS tier,
    count(*) AS orders, sum(amount) AS revenue
FROM live_orders
GROUP BY 1, 2
