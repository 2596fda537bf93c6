-- uses: all_alerts, stream_daily_fraud_report, weekly_mule_review
WITH logged AS (
    SELECT * FROM all_alerts
    UNION ALL
    SELECT 'daily_fraud_report', 'Info', event_date::VARCHAR,
           (event_date + 1)::TIMESTAMP AT TIME ZONE 'UTC', flagged_count
    FROM stream_daily_fraud_report
    UNION ALL
    SELECT 'mule_watchlist_updated', 'Info', 'watchlist', review, count(*) FILTER (score >= 50)
    FROM mule_reviews
    WHERE review IN (SELECT unnest([listed_at, delisted_at]) FROM weekly_mule_review)
    GROUP BY review
)
SELECT row_number() OVER newest_first AS queue_no, *,
       queue_no <= 20 AS in_queue, queue_no <= 7 AS is_shown,
       if(bool_or(severity = 'Critical')
              OVER (newest_first ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING),
          'critical', 'operational') AS system_status
FROM logged
WINDOW newest_first AS (ORDER BY alert_ts DESC, alert_type, entity)
