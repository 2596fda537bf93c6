-- uses: feature_table
SELECT txn_id, namedest, dest_unique_senders, dest_tx_count, is_high_freq_dest FROM feature_table
