SELECT record_hour AS hour_start, count(*) AS records,
    max(overall) AS peak_load, max(own) AS peak_customer_load
FROM (
    SELECT *,
        count(*) OVER (ORDER BY record_us RANGE 20000000 PRECEDING) AS overall,
        count(*) OVER (PARTITION BY customer_id ORDER BY record_us RANGE 20000000 PRECEDING) AS own
    FROM valid_records
)
GROUP BY 1
