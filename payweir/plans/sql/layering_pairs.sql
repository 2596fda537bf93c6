-- uses: scoped_feed
SELECT i.payment_id AS in_payment_id, o.payment_id AS out_payment_id, i.namedest AS account,
       i.amount AS in_amount, o.amount AS out_amount,
       (epoch_us(o.ts) - epoch_us(i.ts)) / 1e6 AS held_seconds
FROM scoped_feed i JOIN scoped_feed o ON i.namedest = o.nameorig
WHERE o.utc > i.utc AND o.utc <= i.utc + INTERVAL 60 MINUTE
  AND o.amount <= i.amount AND 10 * round(100 * o.amount) >= 9 * round(100 * i.amount)
