WITH settings(window_s, grace_s) AS (VALUES (10, 0), (10, 5), (15, 0), (5, 0), (4, 1)),
judged AS (SELECT *, lag_us > (window_s + grace_s) * 1000000 AS late FROM settings, valid_records),
matched AS (
    SELECT window_s, grace_s, count(*) AS pairs,
        count(DISTINCT o.arrival_no) AS matched_orders, count(DISTINCT c.arrival_no) AS matched_changes
    FROM (SELECT * FROM judged WHERE is_order AND NOT late) o
    JOIN (SELECT * FROM judged WHERE NOT is_order AND NOT late) c USING (window_s, grace_s, customer_id)
    WHERE abs(o.record_us - c.record_us) <= window_s * 1000000
    GROUP BY ALL
)
SELECT window_s, grace_s,
    count(*) FILTER (late AND is_order) AS late_orders,
    count(*) FILTER (late AND NOT is_order) AS late_changes,
    coalesce(any_value(pairs), 0) AS pairs,
    count(*) FILTER (NOT late AND is_order) - coalesce(any_value(matched_orders), 0) AS unmatched_orders,
    count(*) FILTER (NOT late AND NOT is_order) - coalesce(any_value(matched_changes), 0) AS unmatched_changes
FROM settings LEFT JOIN judged USING (window_s, grace_s) LEFT JOIN matched USING (window_s, grace_s)
GROUP BY window_s, grace_s
