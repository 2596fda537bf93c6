-- uses: predictions
SELECT model_name, cell.isfraud, cell.predicted,
       count(*) FILTER (p.isfraud = cell.isfraud AND p.predicted = cell.predicted)
           AS prediction_count,
       prediction_count / nullif(count(*) FILTER (p.isfraud = cell.isfraud), 0) AS class_rate
FROM predictions p, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cell(isfraud, predicted)
GROUP BY model_name, cell.isfraud, cell.predicted
