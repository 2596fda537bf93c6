-- uses: split_ledger AS payments, training_payments AS history
-- uses: looked_up_profiles AS profiled, profile_features
SELECT txn_id, sender_known, dest_known, orig_tx_count, orig_mean_amount, orig_std_amount,
       orig_max_amount, orig_total_sent, amount_z_score, orig_cv,
       dest_unique_senders, dest_tx_count, is_high_freq_dest
FROM profile_features
WHERE split_name = 'test'
