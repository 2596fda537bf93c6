-- uses: scored_feed, mule_profiles
WITH reasons AS (
    SELECT payment_id, unnest(risk_factors) AS reason, generate_subscripts(risk_factors, 1) AS nth
    FROM scored_feed
)
SELECT payment_id, coalesce(nth, 0)::INT AS reason_no, reason, ts, nameorig, namedest, amount,
       risk_score, num_senders, num_transactions, total_received, mule_score
FROM scored_feed
LEFT JOIN reasons USING (payment_id)
LEFT JOIN mule_profiles USING (namedest)
WHERE is_flagged
