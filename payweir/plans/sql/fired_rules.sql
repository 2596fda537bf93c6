-- uses: profile_features
-- Each payment with the points and reasons of the twelve rules.
SELECT *,
       [rule FOR rule IN [
           (is_account_drained = 1, 20, 'Account completely drained'),
           (dest_balance_unchanged = 1, 18, 'Destination balance unchanged'),
           (both_balances_wrong = 1, 15, 'Both origin & dest balance errors'),
           (balance_drain_ratio > 0.9, 10, '>90% of balance transferred'),
           (origin_balance_error > 100, 8, 'Large origin balance discrepancy'),
           (zero_dest_before = 1, 7, 'Destination had zero balance'),
           (is_high_freq_dest = 1, 8, 'High-frequency destination account'),
           (abs(amount_z_score) > 3, 6, 'Unusual amount for this sender'),
           (is_off_hours = 1, 5, 'Transaction in off-hours window'),
           (is_round_amount = 1, 3, 'Suspiciously round amount'),
           (is_very_large = 1, 5, 'Very large transaction (>₹1M)'),
           (both_zero_after = 1, 10, 'Both balances zero post-transaction')
       ]::STRUCT(fires BOOLEAN, points INT, reason VARCHAR)[] IF rule.fires] AS fired,
       coalesce(list_sum([rule.points FOR rule IN fired]), 0)::INT AS rule_points,
       least(rule_points, 30) AS rule_contribution,
       [rule.reason FOR rule IN fired] AS risk_factors
FROM profile_features
