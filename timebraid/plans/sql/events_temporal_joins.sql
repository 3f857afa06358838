WITH signups AS (SELECT * FROM events WHERE event_type = 'signup')
SELECT event_id, user_id, ts,
    (SELECT last(s.event_id ORDER BY s.ts, s.event_id) FROM signups s
        WHERE s.user_id = p.user_id AND s.ts <= p.ts) AS signup_id,
    (SELECT max(s.ts) FROM signups s WHERE s.user_id = p.user_id AND s.ts <= p.ts) AS signup_ts,
    (SELECT count(*) FROM signups s
        WHERE s.user_id = p.user_id AND abs(epoch_us(s.ts) - epoch_us(p.ts)) <= 36000000000) AS signups_near
FROM events p
WHERE event_type = 'purchase'
