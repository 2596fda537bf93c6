-- uses: feature_table, fired_rules
SELECT txn_id, rule_points, rule_contribution, risk_factors FROM fired_rules
