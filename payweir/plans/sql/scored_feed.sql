-- uses: scoped_feed AS payments, scoped_feed AS history
-- uses: own_profiles AS profiled, scored_by_replies
SELECT * FROM scored_by_replies
