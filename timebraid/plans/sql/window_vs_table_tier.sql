WITH compared AS (
    SELECT t.day,
        CASE
            WHEN t.tier IS NULL AND count(w.tier) = 0 THEN 'neither'
            WHEN count(w.tier) = 0 THEN 'table_only'
            WHEN t.tier IS NULL THEN 'window_only'
            WHEN bool_and(w.tier = t.tier) THEN 'agree'
            ELSE 'differ'
        END AS outcome
    FROM tiered_orders t JOIN windowed_orders w USING (order_seq)
    GROUP BY order_seq, t.day, t.tier
)
SELECT day, outcome, count(*) AS orders FROM compared GROUP BY ALL
