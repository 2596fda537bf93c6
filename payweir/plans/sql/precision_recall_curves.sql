-- uses: thresholds
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no,
       threshold, frauds_flagged / (frauds_flagged + legits_flagged) AS precision,
       frauds_flagged / all_frauds AS recall, all_frauds / (all_frauds + all_legits) AS baseline
FROM thresholds
WHERE all_frauds > 0
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 1, 0, all_frauds / (all_frauds + all_legits)
FROM thresholds
WHERE all_frauds > 0
