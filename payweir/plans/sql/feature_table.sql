-- uses: scoped_ledger AS payments, scoped_ledger AS history
-- uses: own_profiles AS profiled, profile_features
SELECT txn_id, step, txn_type, amount, nameorig, oldbalanceorg, newbalanceorig,
       namedest, oldbalancedest, newbalancedest, isfraud, isflaggedfraud,
       balance_drain_ratio, is_account_drained, origin_balance_error, has_origin_error,
       dest_balance_error, has_dest_error, both_balances_wrong, dest_balance_unchanged,
       zero_origin_before, zero_dest_before, both_zero_after,
       log_amount, sqrt_amount, is_round_amount, is_large_tx, is_very_large,
       hour_of_day, day_of_month, week_number, is_off_hours, is_weekend,
       orig_tx_count, orig_mean_amount, orig_std_amount, orig_max_amount, orig_total_sent,
       amount_z_score, orig_cv, dest_unique_senders, dest_tx_count, is_high_freq_dest,
       is_transfer, is_cash_out
FROM profile_features
