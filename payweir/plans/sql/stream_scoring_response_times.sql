-- uses: feed_payments
WITH replies AS (
    SELECT payment_id,
           max(called_at) FILTER (model_name = 'forest' AND fraud_prob IS NOT NULL) AS forest,
           max(called_at) FILTER (model_name = 'isolation' AND decision IS NOT NULL) AS detector
    FROM model_calls
    GROUP BY payment_id
)
SELECT payment_id, received_at,
       if(forest IS NULL OR detector IS NULL, NULL, greatest(forest, detector)) AS answered_at,
       (epoch_us(answered_at) - epoch_us(received_at)) / 1000 AS response_ms,
       list_concat(if(forest IS NULL, ['forest'], []), if(detector IS NULL, ['isolation'], []))
           AS missing_replies,
       CASE WHEN response_ms IS NULL THEN 'unanswered'
            WHEN response_ms < 2000 THEN 'on_time'
            ELSE 'late' END AS outcome
FROM feed_payments LEFT JOIN replies USING (payment_id)
WHERE txn_type IN ('TRANSFER', 'CASH_OUT')
