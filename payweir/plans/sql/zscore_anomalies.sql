-- uses: anomaly_values
WITH scores AS (
    SELECT txn_id, isfraud,
           if(min(x) OVER w = max(x) OVER w, 0, (x - avg(x) OVER w) / stddev_pop(x) OVER w) AS z
    FROM anomaly_values
    WHERE split_name = 'test'
    WINDOW w AS (PARTITION BY feature)
)
SELECT txn_id, max(abs(z)) AS max_z, max_z > 3 AS is_anomaly, isfraud
FROM scores
GROUP BY txn_id, isfraud
