-- uses: feature_table
SELECT txn_id, nameorig, orig_tx_count, orig_mean_amount, orig_std_amount, orig_max_amount,
       orig_total_sent, amount_z_score, orig_cv
FROM feature_table
