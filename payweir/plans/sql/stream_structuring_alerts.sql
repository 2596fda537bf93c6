-- uses: feed_payments
SELECT 'structuring' AS alert_type, 'Critical' AS severity, nameorig AS entity,
       time_bucket(INTERVAL 1 MINUTE, ts) + to_minutes(slides) AS alert_ts,
       count(*)::DOUBLE AS alert_value
FROM feed_payments, generate_series(1, 8) ends(slides)
WHERE nameorig IS NOT NULL AND amount % 1000 = 0
GROUP BY entity, alert_ts
HAVING alert_value >= 9
