WITH neighbours AS (
    SELECT topic, log_partition,
        lag(arrival_ts) OVER (PARTITION BY topic, log_partition ORDER BY arrival_ts) AS idle_from, arrival_ts AS idle_to
    FROM envelopes
)
SELECT *, (SELECT count(*) FROM envelopes WHERE arrival_ts > idle_from AND arrival_ts < idle_to) AS records_elsewhere
FROM neighbours
WHERE epoch_us(idle_to) - epoch_us(idle_from) > 600000000
