SELECT model_name, time_bucket(INTERVAL 1 HOUR, called_at) AS window_start, count(*) AS call_count,
       100 * avg(greatest(fraud_prob, 1 - fraud_prob)) AS confidence_pct
FROM (SELECT DISTINCT * FROM model_calls)
WHERE fraud_prob IS NOT NULL
GROUP BY ALL
