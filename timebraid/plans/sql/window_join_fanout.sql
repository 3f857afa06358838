SELECT matches, count(*) AS orders, count(*) FILTER (tiers > 1) AS conflicting_orders,
    coalesce(sum(finite_amount), 0) AS revenue, revenue * greatest(matches - 1, 0) AS overstated_revenue
FROM (
    SELECT order_seq, finite_amount, count(change_seq) AS matches, count(DISTINCT tier) AS tiers
    FROM windowed_orders
    GROUP BY ALL
)
GROUP BY matches
