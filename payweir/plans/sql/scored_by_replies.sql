-- uses: fired_rules
-- Each payment with its logged model replies and the risk score that follows.
SELECT *,
       50 * coalesce(p, 0) AS model_points,
       if(d IS NULL, 0, 20 * (1 - greatest(0, least(1, d + 0.5)))) AS anomaly_points,
       round_even(least(model_points + anomaly_points + rule_contribution, 100), 2) AS risk_score,
       CASE WHEN risk_score >= 70 THEN 'HIGH'
            WHEN risk_score >= 40 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
       round_even(model_points, 2) AS ml_contribution,
       round_even(anomaly_points, 2) AS anomaly_contribution,
       round_even(coalesce(p, 0), 4) AS ml_fraud_prob,
       risk_level = 'HIGH' AS is_flagged
FROM fired_rules
LEFT JOIN (
    SELECT DISTINCT payment_id, fraud_prob AS p FROM model_calls WHERE model_name = 'forest'
) USING (payment_id)
LEFT JOIN (
    SELECT DISTINCT payment_id, decision AS d FROM model_calls WHERE model_name = 'isolation'
) USING (payment_id)
