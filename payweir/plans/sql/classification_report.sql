-- uses: predictions
WITH classes AS (
    SELECT model_name, report_line,
           coalesce(avg((isfraud = label)::INT) FILTER (predicted = label), 0) AS p,
           coalesce(avg((predicted = label)::INT) FILTER (isfraud = label), 0) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
           count(*) FILTER (isfraud = label) AS n,
           avg((isfraud = predicted)::INT) AS accuracy
    FROM predictions, (VALUES ('legitimate', 0), ('fraud', 1)) lines(report_line, label)
    GROUP BY model_name, report_line
)
SELECT model_name, report_line, p AS precision, r AS recall, f AS f1, n AS support, accuracy
FROM classes
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy)
FROM classes
GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT, max(accuracy)
FROM classes
GROUP BY model_name
