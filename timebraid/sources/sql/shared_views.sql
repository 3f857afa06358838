-- Views that the jobs' SQL definitions share. A definition pays only for those that it uses.
WITH envelopes AS (
    SELECT *, true AS is_order FROM order_log
    UNION ALL BY NAME
    SELECT *, false AS is_order FROM customer_log
),
json_objects AS (
    SELECT *,
        CASE WHEN is_order THEN ['orderId', 'customerId', 'productId'] ELSE ['customerId', 'tier'] END AS texts,
        CASE WHEN is_order THEN list_append(texts, 'amount') ELSE texts END AS required,
        CASE WHEN json_valid(msg_value) THEN CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS doc
    FROM envelopes
),
json_members AS (
    SELECT *,
        json_keys(doc) AS names,
        doc ->> 'orderId' AS order_id,
        doc ->> 'customerId' AS customer_id,
        doc ->> 'productId' AS product_id,
        doc ->> 'tier' AS tier,
        CASE WHEN json_type(doc, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
        json_type(doc, '$.timestamp') AS time_type,
        time_type IS NULL AS time_defaulted,
        CASE
            WHEN time_type IS NULL THEN epoch_us(record_ts)
            WHEN time_type IN ('DOUBLE', 'UBIGINT') THEN TRY_CAST(1000000 * TRY_CAST(
                regexp_extract(doc, '"timestamp"\s*:\s*(\d+(\.\d{1,6})?)', 1) AS DECIMAL(24, 6)) AS BIGINT)
            WHEN regexp_full_match(doc ->> 'timestamp', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
                THEN epoch_us(TRY_CAST(regexp_replace(doc ->> 'timestamp', '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ))
        END AS payload_us
    FROM json_objects
),
decoded AS (
    SELECT * EXCLUDE (texts, required, doc, names, time_type),
        epoch_us(record_ts) AS record_us,
        record_ts + to_microseconds(payload_us - epoch_us(record_ts)) AS payload_ts,
        payload_us * 0.000001000 AS payload_s,
        record_ts - to_microseconds((record_us % 3600000000 + 3600000000) % 3600000000) AS record_hour,
        CASE
            WHEN msg_value IS NULL THEN 'null_value'
            WHEN doc IS NULL OR len(names) > list_unique(names) THEN 'bad_json'
            WHEN NOT list_has_all(list_append(required, 'timestamp'), names) THEN 'unknown_field'
            WHEN len([name FOR name IN required IF coalesce(json_type(doc, '$.' || name), 'NULL') = 'NULL']) > 0
                THEN 'missing_field'
            WHEN len([name FOR name IN texts IF json_type(doc, '$.' || name) <> 'VARCHAR']) > 0
                OR (is_order AND NOT coalesce(isfinite(amount), false))
                OR NOT coalesce(time_defaulted OR payload_us BETWEEN 0 AND 253402300799999999, false)
                THEN 'bad_value'
        END AS reason
    FROM json_members
),
-- Valid records, numbered in arrival order, with the stream time that both logs share.
valid_records AS (
    SELECT *,
        row_number() OVER arrival AS arrival_no,
        max(record_ts) OVER arrival AS stream_ts,
        max(record_us) OVER arrival - record_us AS lag_us
    FROM decoded
    WHERE reason IS NULL
    WINDOW arrival AS (ORDER BY arrival_ts, is_order, log_partition, log_offset)
),
log_orders AS (SELECT * EXCLUDE (tier) FROM valid_records WHERE is_order),
log_customers AS (SELECT * EXCLUDE (order_id, product_id, amount) FROM valid_records WHERE NOT is_order),
on_time_orders AS (SELECT * FROM log_orders WHERE lag_us <= 10000000),
on_time_customers AS (SELECT * FROM log_customers WHERE lag_us <= 10000000),
-- Orders with the last tier to arrive before them.
live_orders AS (
    SELECT o.*, c.tier
    FROM log_orders o ASOF LEFT JOIN log_customers c ON o.customer_id = c.customer_id AND o.arrival_no > c.arrival_no
),
-- Orders with the tier of their record time.
dated_orders AS (
    SELECT o.*, c.tier
    FROM log_orders o ASOF LEFT JOIN (
        SELECT customer_id, record_us, arg_max(tier, arrival_no) AS tier FROM log_customers GROUP BY ALL
    ) c ON o.customer_id = c.customer_id AND o.record_us >= c.record_us
),
outbox_orders AS (
    SELECT DISTINCT *,
        epoch_us(created_ts) AS created_us,
        CAST(make_timestamp(epoch_us(created_ts)) AS DATE) AS day,
        CASE WHEN isfinite(amount) THEN amount END AS finite_amount
    FROM order_outbox
),
outbox_changes AS (SELECT DISTINCT *, epoch_us(changed_ts) AS changed_us FROM tier_outbox WHERE tier IS NOT NULL),
-- Outbox orders with the change in force when they were placed.
tiered_orders AS (
    SELECT o.*, c.change_seq, c.tier, c.changed_us, coalesce(c.tier, 'Unknown') AS customer_tier
    FROM outbox_orders o ASOF LEFT JOIN (
        SELECT * FROM outbox_changes QUALIFY change_seq = max(change_seq) OVER (PARTITION BY customer_id, changed_us)
    ) c ON o.customer_id = c.customer_id AND o.created_us >= c.changed_us
),
-- Outbox orders with each change within ten seconds, or once with nulls.
windowed_orders AS (
    SELECT o.*, c.* EXCLUDE (customer_id), coalesce(c.tier, 'Unknown') AS customer_tier
    FROM outbox_orders o
    LEFT JOIN outbox_changes c ON o.customer_id = c.customer_id AND abs(o.created_us - c.changed_us) <= 10000000
),
-- Each tier change with its customer's next one.
tier_steps AS (
    SELECT customer_id, tier AS from_tier, lead(tier) OVER turns AS to_tier,
        lead(changed_us) OVER turns - changed_us AS gap_us
    FROM outbox_changes
    WHERE customer_id IS NOT NULL
    WINDOW turns AS (PARTITION BY customer_id ORDER BY changed_us, change_seq)
),
last_commits AS (
    SELECT job_name, topic, log_partition, last(next_offset ORDER BY commit_ts, commit_id) AS next_offset
    FROM offset_commits
    GROUP BY ALL
)
