-- uses: row_features, sender_profiles, receiver_profiles
-- Payments with stored statistics, or those of a first payment where none are stored.
SELECT * REPLACE (
           coalesce(orig_tx_count, 1) AS orig_tx_count,
           coalesce(orig_mean_amount, amount) AS orig_mean_amount,
           coalesce(orig_std_amount, 0) AS orig_std_amount,
           coalesce(orig_max_amount, amount) AS orig_max_amount,
           coalesce(orig_total_sent, amount) AS orig_total_sent,
           coalesce(dest_unique_senders, 1) AS dest_unique_senders,
           coalesce(dest_tx_count, 1) AS dest_tx_count
       ),
       sender_profiles.nameorig IS NOT NULL AS sender_known,
       receiver_profiles.namedest IS NOT NULL AS dest_known
FROM row_features
LEFT JOIN sender_profiles USING (nameorig)
LEFT JOIN receiver_profiles USING (namedest)
