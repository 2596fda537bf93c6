-- uses: feed_payments
SELECT 'high_value_new_account' AS alert_type, 'Critical' AS severity,
       payment_id::VARCHAR AS entity, ts AS alert_ts, amount AS alert_value, nameorig, namedest
FROM feed_payments
WHERE txn_type = 'TRANSFER' AND amount > 200000 AND oldbalancedest = 0
