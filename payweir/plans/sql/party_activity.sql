-- uses: feed_payments
WITH sides(party_role, account, other, amount, ts) AS (
    SELECT 'sender', nameorig, namedest, amount, ts FROM feed_payments
    UNION ALL
    SELECT 'receiver', namedest, nameorig, amount, ts FROM feed_payments
)
SELECT party_role, account, count(*) AS payment_count, sum(amount) AS total_amount,
       avg(amount) AS mean_amount, count(DISTINCT other) AS counterparty_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM sides
WHERE account IS NOT NULL
GROUP BY party_role, account
