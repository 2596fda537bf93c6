-- The logged probabilities, once each, with the label of their payment.
SELECT DISTINCT model_name, payment_id, fraud_prob, isfraud, (fraud_prob > 0.5)::INT AS predicted
FROM model_calls JOIN payment_feed USING (payment_id)
WHERE fraud_prob IS NOT NULL
