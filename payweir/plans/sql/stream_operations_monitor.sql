-- uses: stream_throughput, stream_hourly_status_volume, daily_success_rate, monthly_volume_yoy
-- uses: category_share, top_accounts, stream_service_health, bank_uptime, alert_queue
SELECT 'stream_throughput' AS panel, count(*) AS row_count FROM stream_throughput
UNION ALL SELECT 'stream_hourly_status_volume', count(*) FROM stream_hourly_status_volume
UNION ALL SELECT 'daily_success_rate', count(*) FROM daily_success_rate
UNION ALL SELECT 'monthly_volume_yoy', count(*) FROM monthly_volume_yoy
UNION ALL SELECT 'category_share', count(*) FROM category_share
UNION ALL SELECT 'top_accounts', count(*) FROM top_accounts
UNION ALL SELECT 'stream_service_health', count(*) FROM stream_service_health
UNION ALL SELECT 'bank_uptime', count(*) FROM bank_uptime
UNION ALL SELECT 'alert_queue', count(*) FROM alert_queue
