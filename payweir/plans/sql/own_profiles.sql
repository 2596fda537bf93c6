-- uses: row_features, sender_profiles, receiver_profiles
-- Payments with their accounts' statistics, where "history" includes the payments themselves.
SELECT * REPLACE (coalesce(orig_std_amount, 0) AS orig_std_amount)
FROM row_features
LEFT JOIN sender_profiles USING (nameorig)
LEFT JOIN receiver_profiles USING (namedest)
