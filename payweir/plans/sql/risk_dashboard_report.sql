-- uses: fraud_capture_curve, model_leaderboard
SELECT count(*) AS payment_count,
       count(*) FILTER (isfraud = 1) AS fraud_count,
       count(*) FILTER (is_flagged) AS high_count,
       100 * high_count / greatest(payment_count, 1) AS review_burden_pct,
       count(*) FILTER (is_flagged AND isfraud = 1) / greatest(high_count, 1) AS high_precision,
       100 * count(*) FILTER (is_flagged AND isfraud = 1) / greatest(fraud_count, 1)
           AS fraud_capture_pct,
       (SELECT coalesce(100 * max(caught_share), 0)
        FROM fraud_capture_curve
        WHERE review_rank <= (SELECT count(*) // 10 + 1 FROM scored_feed)) AS capture_at_tenth_pct,
       (SELECT model_name FROM model_leaderboard WHERE is_best) AS best_model,
       (SELECT roc_auc FROM model_leaderboard WHERE is_best) AS best_roc_auc
FROM scored_feed
