-- uses: scored_feed
SELECT period_name, as_of, count(*) AS payment_count, sum(amount) AS total_amount,
       count(*) FILTER (isfraud = 1) AS fraud_count,
       count(*) FILTER (is_flagged) AS high_risk_count
FROM feed_payments
LEFT JOIN (SELECT payment_id, is_flagged FROM scored_feed) USING (payment_id),
     (SELECT max(ts) AS as_of FROM feed_payments),
     (VALUES ('24h', 24), ('7d', 168)) periods(period_name, span)
WHERE ts > as_of - to_hours(span)
GROUP BY period_name, as_of
