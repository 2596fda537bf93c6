-- uses: feed_payments
WITH grouped AS (
    SELECT payment_id,
           if(category IN ('P2P', 'Merchant', 'Retail', 'Utility', 'Govt'), category, 'Others')
               AS category
    FROM feed_payments
)
SELECT category, count(payment_id) AS payment_count,
       floor(1000 * payment_count / (SELECT greatest(count(*), 1) FROM grouped) + 0.5) / 10
           AS share_pct
FROM (SELECT unnest(['P2P', 'Merchant', 'Retail', 'Utility', 'Govt', 'Others']) AS category)
LEFT JOIN grouped USING (category)
GROUP BY category
