-- uses: feature_table
SELECT txn_id, log_amount, sqrt_amount, is_round_amount, is_large_tx, is_very_large, hour_of_day,
       day_of_month, week_number, is_off_hours, is_weekend, is_transfer, is_cash_out
FROM feature_table
