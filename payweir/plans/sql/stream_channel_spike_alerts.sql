-- uses: feed_payments
SELECT 'channel_spike' AS alert_type, 'Warning' AS severity, txn_type AS entity,
       time_bucket(INTERVAL 1 SECOND, ts) + INTERVAL 1 SECOND AS alert_ts,
       count(*)::DOUBLE AS alert_value
FROM feed_payments
WHERE txn_type IS NOT NULL
GROUP BY entity, alert_ts
HAVING alert_value > 0.8 * 20
