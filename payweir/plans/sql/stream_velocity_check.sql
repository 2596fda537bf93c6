-- uses: feed_payments
SELECT payment_id, nameorig, ts,
       count(*) OVER span AS recent_count, sum(amount) OVER span AS recent_amount
FROM feed_payments
WHERE nameorig IS NOT NULL
WINDOW span AS (
    PARTITION BY nameorig ORDER BY utc RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW
)
QUALIFY recent_count > 3
