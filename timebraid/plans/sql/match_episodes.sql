WITH RECURSIVE pairs AS (SELECT * FROM windowed_orders WHERE change_seq IS NOT NULL),
links AS (SELECT DISTINCT a.change_seq, b.change_seq AS linked FROM pairs a JOIN pairs b USING (order_seq)),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.change_seq, links.linked FROM reach JOIN links ON reach.linked = links.change_seq
),
members AS (
    SELECT *, row_number() OVER (PARTITION BY order_seq) = 1 AS first_of_order
    FROM pairs JOIN (SELECT change_seq, min(linked) AS episode FROM reach GROUP BY change_seq) USING (change_seq)
)
SELECT min(order_seq) AS episode_id, customer_id, count(DISTINCT order_seq) AS orders,
    count(DISTINCT change_seq) AS changes, count(*) AS pairs,
    min(least(created_ts, changed_ts)) AS start_ts, max(greatest(created_ts, changed_ts)) AS end_ts,
    coalesce(sum(finite_amount) FILTER (first_of_order), 0) AS revenue
FROM members
GROUP BY episode, customer_id
