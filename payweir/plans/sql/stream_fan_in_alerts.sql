-- uses: feed_payments
SELECT 'fan_in_burst' AS alert_type, 'Critical' AS severity, namedest AS entity,
       time_bucket(INTERVAL 5 MINUTE, ts) + to_minutes(5 * slides) AS alert_ts,
       count(DISTINCT nameorig)::DOUBLE AS alert_value
FROM feed_payments, generate_series(1, 6) ends(slides)
WHERE namedest IS NOT NULL AND oldbalancedest = newbalancedest
GROUP BY entity, alert_ts
HAVING alert_value >= 12
