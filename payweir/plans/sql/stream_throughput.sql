-- uses: feed_payments
WITH seconds AS (
    SELECT time_bucket(INTERVAL 1 SECOND, ts) AS tick, count(*) AS n FROM feed_payments GROUP BY ALL
)
SELECT time_bucket(INTERVAL 1 MINUTE, tick) AS window_start,
       sum(n)::BIGINT AS payment_count, payment_count / 60 AS mean_tps, max(n) AS peak_tps,
       least(100, 100 * peak_tps / 5000) AS capacity_pct,
       CASE WHEN capacity_pct > 80 THEN 'red' WHEN capacity_pct > 60 THEN 'amber' ELSE 'green' END
           AS load_band
FROM seconds
GROUP BY window_start
