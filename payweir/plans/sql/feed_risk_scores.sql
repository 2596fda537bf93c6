-- uses: scored_feed
SELECT payment_id, ts, amount, risk_score, risk_level, ml_contribution, anomaly_contribution,
       rule_contribution, ml_fraud_prob, is_flagged, risk_factors,
       CASE risk_level WHEN 'HIGH' THEN 'hold' WHEN 'MEDIUM' THEN 'authenticate' ELSE 'allow' END
           AS recommended_action,
       isfraud
FROM scored_feed
