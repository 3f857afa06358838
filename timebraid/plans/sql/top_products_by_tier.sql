SELECT customer_tier AS tier,
    CAST(row_number() OVER (PARTITION BY customer_tier ORDER BY count(*) DESC, product_id) AS INTEGER) AS product_rank,
    product_id, count(*) AS orders, coalesce(sum(finite_amount), 0) AS revenue
FROM tiered_orders
WHERE product_id IS NOT NULL
GROUP BY customer_tier, product_id
QUALIFY product_rank <= 10
