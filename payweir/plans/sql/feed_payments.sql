-- The feed's valid payments, once each, with their time on the UTC clock.
SELECT DISTINCT *, make_timestamp(epoch_us(ts)) AS utc
FROM payment_feed
WHERE ts IS NOT NULL AND amount > 0
