-- uses: predictions
WITH ranges AS (
    SELECT model_name, isfraud, count(*) AS n, if(min(fraud_prob) = max(fraud_prob), 0.5, 0) AS pad,
           min(fraud_prob) - pad AS low, max(fraud_prob) + pad AS high, (high - low) / 50 AS width
    FROM predictions
    GROUP BY model_name, isfraud
), counts AS (
    SELECT model_name, isfraud,
           least(floor(50 * (fraud_prob - low) / (high - low)), 49)::INT AS bin_no, count(*) AS size
    FROM predictions JOIN ranges USING (model_name, isfraud)
    GROUP BY ALL
)
SELECT model_name, isfraud, bin_no,
       low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high,
       coalesce(size, 0) AS prediction_count, prediction_count / (n * width) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN counts USING (model_name, isfraud, bin_no)
