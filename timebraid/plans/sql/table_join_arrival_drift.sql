SELECT log_partition, log_offset, live.order_id, live.customer_id, live.amount,
    coalesce(live.tier, 'Unknown') AS live_tier, coalesce(dated.tier, 'Unknown') AS event_time_tier
FROM live_orders live JOIN dated_orders dated USING (log_partition, log_offset)
WHERE live_tier <> event_time_tier
