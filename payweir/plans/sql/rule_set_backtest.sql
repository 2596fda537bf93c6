-- uses: feature_values
WITH derived AS (
    SELECT txn_id, feature, x FROM feature_values
    UNION ALL SELECT txn_id, 'week_number', week_number FROM feature_table
    UNION ALL SELECT txn_id, 'orig_max_amount', orig_max_amount FROM feature_table
), scores AS (
    SELECT rule_set, txn_id, isfraud,
           least(30, sum(CASE WHEN comparison = 'gt' AND coalesce(x, 0) > threshold
                                OR comparison = 'lt' AND coalesce(x, 0) < threshold
                                OR comparison = 'abs_gt' AND abs(coalesce(x, 0)) > threshold
                              THEN points ELSE 0 END)) AS score
    FROM (SELECT txn_id, isfraud, candidate_rules.* FROM feature_table, candidate_rules)
    LEFT JOIN derived USING (txn_id, feature)
    GROUP BY ALL
)
SELECT rule_set, rule_count,
       coalesce(avg(score), 0) AS mean_score,
       count(*) FILTER (score = 30) AS flagged_count,
       count(*) FILTER (score = 30 AND isfraud = 1) AS caught_count,
       coalesce(caught_count / nullif(flagged_count, 0), 0) AS precision,
       coalesce(caught_count / nullif(sum(isfraud), 0), 0) AS recall,
       coalesce(100 * flagged_count / nullif(count(txn_id), 0), 0) AS review_burden_pct
FROM (SELECT rule_set, count(*) AS rule_count FROM candidate_rules GROUP BY rule_set)
LEFT JOIN scores USING (rule_set)
GROUP BY rule_set, rule_count
