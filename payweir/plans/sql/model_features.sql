-- uses: feature_table
-- The 31 model inputs as doubles, with their nulls.
SELECT txn_id, isfraud, COLUMNS(* EXCLUDE (txn_id, isfraud))::DOUBLE
FROM (
    SELECT txn_id, isfraud,
           balance_drain_ratio, is_account_drained, origin_balance_error, has_origin_error,
           dest_balance_error, has_dest_error, both_balances_wrong, dest_balance_unchanged,
           zero_origin_before, zero_dest_before, both_zero_after,
           log_amount, sqrt_amount, is_round_amount, is_large_tx, is_very_large,
           hour_of_day, day_of_month, is_off_hours, is_weekend,
           orig_tx_count, orig_mean_amount, orig_std_amount, orig_cv, amount_z_score,
           orig_total_sent, dest_unique_senders, dest_tx_count, is_high_freq_dest,
           is_transfer, is_cash_out
    FROM feature_table
)
