WITH readers AS (
    SELECT * FROM (SELECT DISTINCT job_name FROM offset_commits), (SELECT DISTINCT topic, log_partition FROM envelopes)
)
SELECT job_name, topic, log_partition, next_offset,
    count(*) FILTER (coalesce(log_offset >= next_offset, true)) AS pending_records,
    min(arrival_ts) FILTER (coalesce(log_offset >= next_offset, true)) AS oldest_pending_ts
FROM readers
LEFT JOIN last_commits USING (job_name, topic, log_partition)
JOIN envelopes USING (topic, log_partition)
GROUP BY job_name, topic, log_partition, next_offset
