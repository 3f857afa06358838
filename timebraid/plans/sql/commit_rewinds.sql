WITH commits AS (
    SELECT commit_id, job_name, topic, log_partition, commit_ts,
        lag(next_offset) OVER (PARTITION BY job_name, topic, log_partition ORDER BY commit_ts, commit_id)
            AS previous_offset,
        next_offset
    FROM offset_commits
)
SELECT *, (
    SELECT count(*) FROM envelopes e
    WHERE e.topic = c.topic AND e.log_partition = c.log_partition
        AND log_offset >= next_offset AND log_offset < previous_offset
) AS replayed_records
FROM commits c
WHERE next_offset < previous_offset
