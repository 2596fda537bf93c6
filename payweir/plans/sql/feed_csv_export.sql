-- uses: scored_feed
SELECT payment_id, floor(amount + 0.5)::BIGINT AS amount_inr, nullif(category, '') AS category,
       bank_name, strftime(utc, '%Y-%m-%d %H:%M:%S') AS paid_at,
       floor(risk_score + 0.5)::INT AS risk_score, if(isfraud = 1, 'FRAUD', 'CLEAN') AS fraud_flag
FROM scored_feed LEFT JOIN banks USING (bank_id)
