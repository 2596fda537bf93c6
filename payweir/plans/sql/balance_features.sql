-- uses: feature_table
SELECT txn_id, balance_drain_ratio, is_account_drained, origin_balance_error, has_origin_error,
       dest_balance_error, has_dest_error, both_balances_wrong, dest_balance_unchanged,
       zero_origin_before, zero_dest_before, both_zero_after
FROM feature_table
