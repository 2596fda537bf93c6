SELECT payment_id, count(*)::INT AS member_count, avg(fraud_prob) AS ensemble_prob,
       (ensemble_prob > 0.5)::INT AS predicted
FROM (SELECT DISTINCT * FROM model_calls)
WHERE model_name IN ('forest', 'boosting', 'weighted_boosting') AND fraud_prob IS NOT NULL
GROUP BY payment_id
HAVING count(*) >= 2
