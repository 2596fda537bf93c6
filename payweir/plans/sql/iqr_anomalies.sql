-- uses: anomaly_values
WITH quartiles AS (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM anomaly_values
    WHERE split_name = 'train'
    GROUP BY feature
)
SELECT txn_id,
       (count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)))::INT AS votes,
       votes >= 2 AS is_anomaly,
       isfraud
FROM anomaly_values LEFT JOIN quartiles USING (feature)
WHERE split_name = 'test'
GROUP BY txn_id, isfraud
