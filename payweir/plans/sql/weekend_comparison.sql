-- uses: feature_table
WITH timed AS (
    SELECT *, count(*) OVER (PARTITION BY is_weekend, hour_of_day) AS hour_count
    FROM feature_table
    WHERE step IS NOT NULL
)
SELECT is_weekend, count(*) AS txn_count, avg(amount) AS mean_amount,
       100 * avg(isfraud) AS fraud_pct,
       first(hour_of_day ORDER BY hour_count DESC, hour_of_day) AS peak_hour,
       max(hour_count) AS peak_count
FROM timed
GROUP BY is_weekend
