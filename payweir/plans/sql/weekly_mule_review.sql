-- uses: mule_reviews
WITH spells AS (
    SELECT namedest, min(review) AS listed_at, delisted_at,
           arg_min(score, review) AS entry_score, max(score) AS peak_score
    FROM (
        SELECT *, min(if(score < 50, review, NULL)) OVER onwards AS delisted_at
        FROM mule_reviews
        WINDOW onwards AS (PARTITION BY namedest ORDER BY review DESC)
    )
    WHERE score >= 50
    GROUP BY namedest, delisted_at
)
SELECT spells.*, count(payment_id) AS payments_while_listed,
       coalesce(sum(amount), 0) AS amount_while_listed,
       count(*) FILTER (isfraud = 1) AS frauds_while_listed
FROM spells LEFT JOIN scoped_feed
  ON spells.namedest = scoped_feed.namedest
 AND ts >= listed_at AND (delisted_at IS NULL OR ts < delisted_at)
GROUP BY ALL
