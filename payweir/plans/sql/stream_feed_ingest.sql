-- uses: feed_payments
SELECT * EXCLUDE (utc), utc::DATE AS event_date, received_at > ts + INTERVAL 10 MINUTE AS is_late
FROM feed_payments
