-- uses: stream_large_transfer_alerts, stream_fan_in_alerts, stream_channel_spike_alerts
-- uses: stream_off_hours_alerts, stream_structuring_alerts
-- uses: stream_bank_latency_alerts, stream_bank_timeout_alerts
SELECT * EXCLUDE (nameorig, namedest) FROM stream_large_transfer_alerts
UNION ALL SELECT * FROM stream_fan_in_alerts
UNION ALL SELECT * FROM stream_channel_spike_alerts
UNION ALL SELECT * FROM stream_off_hours_alerts
UNION ALL SELECT * FROM stream_structuring_alerts
UNION ALL SELECT * FROM stream_bank_latency_alerts
UNION ALL SELECT * FROM stream_bank_timeout_alerts
