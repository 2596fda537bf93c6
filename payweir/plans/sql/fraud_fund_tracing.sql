-- uses: layering_pairs
WITH RECURSIVE routes(source_payment_id, payment_id, hops) AS (
    SELECT payment_id, payment_id, 0 FROM scoped_feed WHERE isfraud = 1
    UNION
    SELECT source_payment_id, out_payment_id, hops + 1
    FROM routes JOIN layering_pairs ON payment_id = in_payment_id
)
SELECT source_payment_id, payment_id, min(hops) AS hops, namedest, amount, ts,
       payment_id NOT IN (SELECT in_payment_id FROM layering_pairs) AS is_terminal
FROM routes JOIN scoped_feed USING (payment_id)
WHERE hops > 0
GROUP BY source_payment_id, payment_id, namedest, amount, ts
