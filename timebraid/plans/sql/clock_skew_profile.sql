SELECT topic, CAST(make_timestamp(record_us) AS DATE) AS day, count(*) AS records,
    count(*) FILTER (time_defaulted) AS time_absent,
    count(*) FILTER (abs(skew) > 10000000) AS beyond_window,
    min(skew) AS min_skew_us, quantile_disc(skew, 0.5) AS median_skew_us, max(skew) AS max_skew_us
FROM (SELECT *, CASE WHEN NOT time_defaulted THEN record_us - payload_us END AS skew FROM valid_records)
GROUP BY ALL
