-- uses: scored_feed
SELECT threshold,
       count(*) FILTER (risk_score >= threshold) AS flagged_count,
       count(*) FILTER (risk_score >= threshold AND isfraud = 1) AS caught_count,
       caught_count / greatest(flagged_count, 1) AS precision,
       100 * caught_count / greatest(count(*) FILTER (isfraud = 1), 1) AS fraud_capture_pct,
       100 * flagged_count / greatest(count(payment_id), 1) AS review_burden_pct,
       100 * (flagged_count - caught_count) / greatest(count(*) FILTER (isfraud = 0), 1)
           AS false_positive_pct
FROM (SELECT range::INT AS threshold FROM range(101)) LEFT JOIN scored_feed ON true
GROUP BY threshold
