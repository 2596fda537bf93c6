-- uses: scoped_feed AS payments, mule_profiles
SELECT *
FROM mule_profiles JOIN (SELECT namedest, max(ts) AS last_ts FROM payments GROUP BY namedest)
USING (namedest)
WHERE mule_score >= 50
