SELECT topic, log_partition, stop_offset,
    count(*) FILTER (stop_offset IS NULL OR log_offset < stop_offset) AS decoded,
    count(*) FILTER (log_offset >= stop_offset) AS blocked,
    count(*) FILTER (log_offset >= stop_offset AND reason IS NULL) AS blocked_valid
FROM (
    SELECT *, min(log_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY topic, log_partition) AS stop_offset
    FROM decoded
)
GROUP BY ALL
