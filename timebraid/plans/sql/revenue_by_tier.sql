SELECT day, customer_tier AS tier, count(*) AS orders, count(DISTINCT customer_id) AS buyers,
    coalesce(sum(finite_amount), 0) AS revenue, avg(finite_amount) AS mean_amount
FROM tiered_orders
GROUP BY day, customer_tier
