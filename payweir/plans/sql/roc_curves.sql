-- uses: thresholds
WITH corners AS (
    SELECT *
    FROM thresholds
    WHERE all_frauds > 0 AND all_legits > 0
    WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY row_number() OVER falling = 1
         OR frauds IS DISTINCT FROM lead(frauds) OVER falling
         OR legits IS DISTINCT FROM lead(legits) OVER falling
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) AS point_no,
       threshold, legits_flagged / all_legits AS fpr, frauds_flagged / all_frauds AS tpr,
       row_number() OVER (PARTITION BY model_name ORDER BY abs(threshold - 0.5), threshold DESC) = 1
           AS is_operating_point
FROM corners
UNION ALL
SELECT DISTINCT model_name, 0, NULL, 0, 0, false FROM corners
