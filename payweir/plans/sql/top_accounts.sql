-- uses: feed_payments
WITH parties AS (
    SELECT payment_id, nameorig AS account FROM feed_payments
    UNION
    SELECT payment_id, namedest FROM feed_payments
)
SELECT account, row_number() OVER (ORDER BY count(*) DESC, account)::INT AS account_rank,
       count(*) AS payment_count, 100 * count(*) / max(count(*)) OVER () AS leader_pct
FROM parties
WHERE account IS NOT NULL
GROUP BY account
QUALIFY account_rank <= 7
