-- uses: feed_payments
SELECT 'off_hours_burst' AS alert_type, 'Warning' AS severity, 'network' AS entity,
       time_bucket(INTERVAL 1 MINUTE, ts) + to_minutes(slides) AS alert_ts,
       count(*)::DOUBLE AS alert_value
FROM feed_payments, generate_series(1, 5) ends(slides)
WHERE hour(utc) = 23 OR hour(utc) <= 5
GROUP BY alert_ts
HAVING alert_value >= 47
