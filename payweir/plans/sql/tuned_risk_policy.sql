-- uses: scored_feed, predictions
WITH split AS (
    SELECT payment_id, isfraud, anomaly_points, rule_contribution, risk_level AS default_level,
           row_number() OVER (ORDER BY ts, payment_id) <= 4 * count(*) OVER () // 5 AS is_early
    FROM scored_feed
), early AS (
    SELECT * FROM predictions WHERE payment_id IN (SELECT payment_id FROM split WHERE is_early)
), best AS (
    SELECT model_name
    FROM early fraud JOIN early legit USING (model_name)
    WHERE fraud.isfraud = 1 AND legit.isfraud = 0
    GROUP BY model_name
    ORDER BY avg(sign(fraud.fraud_prob - legit.fraud_prob)) DESC,
             list_position(['logistic', 'forest', 'boosting', 'weighted_boosting'], model_name),
             model_name
    LIMIT 1
), rescored AS (
    SELECT *, round_even(
               least(50 * coalesce(fraud_prob, 0) + anomaly_points + rule_contribution, 100), 2
           ) AS risk_score
    FROM (SELECT *, coalesce((FROM best), 'forest') AS model_name FROM split)
    LEFT JOIN predictions USING (payment_id, model_name, isfraud)
), sweep AS (
    SELECT threshold, sum(isfraud) AS frauds, count(*) FILTER (risk_score >= threshold) AS flagged,
           count(*) FILTER (risk_score >= threshold AND isfraud = 1) AS caught
    FROM (SELECT range::INT AS threshold FROM range(101)) JOIN rescored ON is_early
    GROUP BY threshold
    HAVING frauds > 0
), limits AS (
    SELECT coalesce(arg_max(threshold, (2 * caught / (flagged + frauds), threshold)), 70)
               AS high_limit,
           least(high_limit, coalesce(max(threshold) FILTER (10 * caught > 9 * frauds), 40))
               AS medium_limit
    FROM sweep
)
SELECT payment_id, model_name, high_limit, medium_limit, risk_score,
       CASE WHEN risk_score >= high_limit THEN 'HIGH'
            WHEN risk_score >= medium_limit THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
       risk_level = 'HIGH' AS is_flagged, default_level, isfraud
FROM rescored JOIN limits ON NOT is_early
