-- uses: feed_payments
SELECT payment_id, nameorig,
       count(*) OVER earlier AS prior_count,
       (epoch_us(ts) - epoch_us(max(ts) OVER earlier)) / 1e6 AS gap_seconds,
       avg(amount) OVER earlier AS prior_mean,
       if(prior_count > 1 AND min(amount) OVER earlier = max(amount) OVER earlier,
          0, stddev_samp(amount) OVER earlier) AS prior_std,
       amount / prior_mean AS amount_ratio,
       coalesce(prior_std > 0 AND amount > round(prior_mean + 3 * prior_std, 2), false) AS is_spike
FROM feed_payments
WHERE nameorig IS NOT NULL
WINDOW earlier AS (
    PARTITION BY nameorig ORDER BY ts, payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
