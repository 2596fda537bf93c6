-- uses: scoped_feed AS payments, scoped_ledger AS history
-- uses: looked_up_profiles AS profiled, scored_by_replies
SELECT payment_id, ts, nameorig, namedest, amount, risk_score, rule_contribution, risk_factors
FROM scored_by_replies
WHERE p IS NOT NULL AND d IS NOT NULL AND risk_score >= 70
