-- uses: scoped_feed
-- Each receiver's mule score at every Monday midnight after its first payment.
WITH received AS (SELECT * FROM scoped_feed WHERE namedest IS NOT NULL),
mondays AS (
    SELECT unnest(generate_series(
        date_trunc('week', min(utc))::TIMESTAMP,
        date_trunc('week', max(utc))::TIMESTAMP,
        INTERVAL 7 DAY
    )) + INTERVAL 7 DAY AS review
    FROM received
)
SELECT namedest, review AT TIME ZONE 'UTC' AS review,
       if(count(DISTINCT nameorig) > 3, 25, 0)
           + if(count(*) FILTER (oldbalancedest = newbalancedest) > count(*) / 2, 35, 0)
           + if(avg(round(abs(oldbalancedest + amount - newbalancedest), 2)) > 100, 20, 0)
           + if(count(*) > 5, 10, 0)
           + if(max(amount) > 500000, 10, 0) AS score
FROM received JOIN mondays ON utc < review
GROUP BY namedest, review
