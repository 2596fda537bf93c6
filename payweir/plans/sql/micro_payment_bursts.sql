-- uses: feed_payments
WITH tiny AS (
    SELECT *,
           if(utc - lag(utc) OVER (PARTITION BY nameorig ORDER BY ts) <= INTERVAL 10 MINUTE, 0, 1)
               AS starts
    FROM feed_payments
    WHERE amount <= 100 AND nameorig IS NOT NULL
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY nameorig ORDER BY ts) AS burst FROM tiny
)
SELECT nameorig, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS payment_count,
       sum(amount) AS total_amount, count(DISTINCT namedest) AS receiver_count
FROM numbered
GROUP BY nameorig, burst
HAVING count(*) > 3
