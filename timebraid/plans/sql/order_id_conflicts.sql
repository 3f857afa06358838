SELECT order_id, count(DISTINCT (customer_id, product_id, amount, payload_us)) AS variants, count(*) AS records,
    count(DISTINCT customer_id) AS customers, min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM log_orders
GROUP BY order_id
HAVING variants > 1
