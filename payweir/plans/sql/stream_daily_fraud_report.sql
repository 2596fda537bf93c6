-- uses: scored_feed
SELECT utc::DATE AS event_date, count(*) AS payment_count, sum(amount) AS total_amount,
       count(*) FILTER (isfraud = 1) AS fraud_count, sum(amount * isfraud) AS fraud_amount,
       count(*) FILTER (is_flagged) AS flagged_count
FROM feed_payments LEFT JOIN (SELECT payment_id, is_flagged FROM scored_feed) USING (payment_id)
GROUP BY event_date
