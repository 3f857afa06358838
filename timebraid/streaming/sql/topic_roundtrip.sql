SELECT topic, log_partition, log_offset, msg_key, msg_value, record_ts, arrival_ts FROM envelopes
