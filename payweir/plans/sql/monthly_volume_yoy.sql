-- uses: feed_payments
WITH months AS (
    SELECT date_trunc('month', utc)::DATE AS month_start, count(*) AS payment_count,
           sum(amount) AS total_amount
    FROM feed_payments
    GROUP BY month_start
)
SELECT this.*, earlier.total_amount AS prior_year_amount,
       100 * (this.total_amount - prior_year_amount) / prior_year_amount AS growth_pct
FROM months this
LEFT JOIN months earlier ON this.month_start = earlier.month_start + INTERVAL 1 YEAR
