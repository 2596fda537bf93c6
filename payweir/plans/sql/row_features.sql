-- The features of each row of "payments" that need no other row.
SELECT *,
       if(oldbalanceorg > 0, least(amount / oldbalanceorg, 1), 1) AS balance_drain_ratio,
       if(newbalanceorig = 0, 1, 0) AS is_account_drained,
       round(abs(oldbalanceorg - amount - newbalanceorig), 2) AS origin_balance_error,
       if(origin_balance_error > 0.1, 1, 0) AS has_origin_error,
       round(abs(oldbalancedest + amount - newbalancedest), 2) AS dest_balance_error,
       if(dest_balance_error > 0.1, 1, 0) AS has_dest_error,
       least(has_origin_error, has_dest_error) AS both_balances_wrong,
       if(oldbalancedest = newbalancedest, 1, 0) AS dest_balance_unchanged,
       if(oldbalanceorg = 0, 1, 0) AS zero_origin_before,
       if(oldbalancedest = 0, 1, 0) AS zero_dest_before,
       if(newbalanceorig = 0 AND newbalancedest = 0, 1, 0) AS both_zero_after,
       ln(1 + amount) AS log_amount,
       sqrt(amount) AS sqrt_amount,
       if(amount % 1000 = 0, 1, 0) AS is_round_amount,
       if(amount > 200000, 1, 0) AS is_large_tx,
       if(amount > 1000000, 1, 0) AS is_very_large,
       (step % 24 + 24) % 24 AS hour_of_day,
       floor(step / 24)::INT + 1 AS day_of_month,
       floor(step / 168)::INT + 1 AS week_number,
       if(hour_of_day = 23 OR hour_of_day <= 5, 1, 0) AS is_off_hours,
       if((day_of_month % 7 + 7) % 7 IN (0, 6), 1, 0) AS is_weekend,
       if(txn_type = 'TRANSFER', 1, 0) AS is_transfer,
       if(txn_type = 'CASH_OUT', 1, 0) AS is_cash_out
FROM payments
