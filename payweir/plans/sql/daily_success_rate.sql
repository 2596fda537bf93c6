-- uses: feed_payments
WITH days AS (
    SELECT utc::DATE AS event_date, count(*) AS payment_count,
           count(*) FILTER (pay_status = 'SUCCESS') AS success_count
    FROM feed_payments
    GROUP BY event_date
)
SELECT *, 100 * success_count / payment_count AS success_pct,
       100 * sum(success_count) OVER earlier / sum(payment_count) OVER earlier AS baseline_pct,
       success_pct - baseline_pct AS change_points
FROM days
WINDOW earlier AS (
    ORDER BY event_date RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
